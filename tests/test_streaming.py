"""Streaming flow: equal to the batch jobs, and exact under restarts and replays."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from msglake.operators import archive as A
from msglake.plans import feed as PF
from msglake.plans import streams as J
from msglake.streaming import pipeline as SP

from conftest import spark_rows


def _hourly(spark, root):
    stats = A.archive_stats(PF.unique_messages(spark, root), "hourly")
    return sorted((r.archive_name, r.messages, r.file_bytes) for r in stats.collect())


def test_dedup_stream_keeps_each_message_once(spark, root, tmp_path):
    out = J.dedup_stream(spark, root, dest=str(tmp_path))
    batch = PF.unique_messages(spark, root).select(F.sha2("msg", 256).alias("d"))
    assert out.count() == out.select("digest").distinct().count()
    assert spark_rows(out.select(F.hex("digest").alias("d")))[1] == \
        spark_rows(batch.select(F.upper("d").alias("d")))[1]


def test_pipeline_equals_batch_and_restart_adds_nothing(spark, root, tmp_path):
    files = J.run_pipeline(spark, root, dest=str(tmp_path))
    got = sorted((r.file, r.messages, r.file_bytes) for r in files.collect())
    assert got == _hourly(spark, root)
    # A second run on the same checkpoint finds no new input.
    query = SP.run_pipeline(J.feed_stream(spark, root), str(tmp_path))
    query.awaitTermination()
    again = SP.written_files(spark, str(tmp_path))
    assert sorted((r.file, r.messages, r.file_bytes) for r in again.collect()) == got


def test_batches_and_replay_equal_one_batch(spark, root, tmp_path):
    raw = PF.raw_feed(spark, root).withColumn("sent_at", F.lit(None).cast("timestamp"))
    cut = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early, late = raw.filter(F.col("received_at") < cut), raw.filter(F.col("received_at") >= cut)
    out = str(tmp_path)
    SP.process_batch(early, 0, out)
    SP.process_batch(late, 1, out)
    SP.process_batch(late, 1, out)  # a replay of batch 1 after a crash
    SP.seal_open_archives(spark, out)
    files = SP.written_files(spark, out)
    assert sorted((r.file, r.messages, r.file_bytes) for r in files.collect()) == _hourly(spark, root)
    history = spark.read.parquet(f"{out}/{SP.HISTORY}")
    assert history.count() == PF.unique_messages(spark, root).count()
    counters = spark.read.parquet(f"{out}/{SP.COUNTERS}").collect()
    assert sum(r.incoming for r in counters) == raw.count()
    for r in counters:
        assert r.dedup_incoming == r.dedup_invalid + r.unique + r.duplicates


def test_ingest_stream_copies_the_feed(spark, root, tmp_path):
    out = J.ingest_stream(spark, root, dest=str(tmp_path))
    feed = spark.read.parquet(f"{root}/gossip_feed.parquet")
    assert spark_rows(out.select("seq", "payload"))[1] == spark_rows(feed.select("seq", "payload"))[1]


def test_archive_stream_holds_every_unique_message(spark, root, tmp_path):
    files = J.archive_stream(spark, root, dest=str(tmp_path))
    unique = PF.unique_messages(spark, root)
    assert files.agg(F.sum("messages")).first()[0] == unique.count()
    assert files.count() == files.select("file").distinct().count()


def test_several_micro_batches_equal_one_batch(spark, root, tmp_path):
    """The feed split into three files, read one file per trigger: three micro-batches."""
    feed_dir = tmp_path / "feed"
    raw = spark.read.parquet(f"{root}/gossip_feed.parquet")
    cuts = raw.agg(F.percentile_approx("received_at", [0.33, 0.66])).first()[0]
    parts = [raw.filter(F.col("received_at") < cuts[0]),
             raw.filter((F.col("received_at") >= cuts[0]) & (F.col("received_at") < cuts[1])),
             raw.filter(F.col("received_at") >= cuts[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(feed_dir / f"part{i}"))
    # One folder of files, named so that they are listed in time order.
    import glob
    import shutil
    flat = tmp_path / "flat"
    flat.mkdir()
    import os
    for i in range(3):
        for f in glob.glob(str(feed_dir / f"part{i}" / "*.parquet")):
            target = flat / f"feed-{i}.parquet"
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))  # oldest file first
    out = str(tmp_path / "out")
    query = SP.run_pipeline(SP.ingest_stream(spark, str(flat), max_files_per_trigger=1), out)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    SP.seal_open_archives(spark, out)
    files = SP.written_files(spark, out)
    assert sorted((r.file, r.messages, r.file_bytes) for r in files.collect()) == _hourly(spark, root)
    assert files.select("batch_id").distinct().count() > 1


def test_late_rows_are_appended_to_their_files(spark, root, tmp_path):
    """Files arriving newest first: nothing is lost, nothing is archived twice."""
    import os
    raw = spark.read.parquet(f"{root}/gossip_feed.parquet")
    cut = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    flat = tmp_path / "flat"
    for i, part in enumerate([raw.filter(F.col("received_at") >= cut), raw.filter(F.col("received_at") < cut)]):
        part.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        for name in os.listdir(tmp_path / f"p{i}"):
            if name.endswith(".parquet"):
                flat.mkdir(exist_ok=True)
                target = flat / f"feed-{i}.parquet"
                os.replace(tmp_path / f"p{i}" / name, target)
                os.utime(target, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    out = str(tmp_path / "out")
    query = SP.run_pipeline(SP.ingest_stream(spark, str(flat), max_files_per_trigger=1), out)
    query.awaitTermination()
    SP.seal_open_archives(spark, out)
    files = SP.written_files(spark, out)
    assert files.agg(F.sum("messages")).first()[0] == PF.unique_messages(spark, root).count()
    history = spark.read.parquet(f"{out}/{SP.HISTORY}")
    assert history.count() == history.select("digest").distinct().count() == PF.unique_messages(spark, root).count()


def _unique(spark, rows):
    schema = "seq long, received_at timestamp, msg binary"
    return spark.createDataFrame([(i, datetime(2026, 2, 1, h, m), msg) for i, h, m, msg in rows], schema)


def test_feed_stored_as_a_folder(spark, root, tmp_path):
    feed = spark.read.parquet(f"{root}/gossip_feed.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "gossip_feed.parquet"))
    assert J.ingest_stream(spark, str(tmp_path), dest=str(tmp_path / "out")).count() == feed.count()
