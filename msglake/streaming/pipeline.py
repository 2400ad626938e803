"""The collector as Structured Streaming queries.

``ingest_stream`` reads the raw feed as a stream. ``dedup_stream`` removes
repeats with state that never expires (identity is forever). ``run_pipeline``
is the whole flow, one micro-batch at a time in ``foreachBatch``:

1. clean the batch (admit, filter, unwrap) and count it;
2. keep only messages no earlier batch kept (history probe, first arrival);
3. append them to ``history``, partitioned by ``batch_id``;
4. stage them by archive bucket and write the GSP file of every bucket older
   than the newest one seen.

Step 2 scans the digest column of the whole history each batch, which keeps
first arrival exact but grows with the history; ``dedup_stream`` and
``archive_stream`` keep the digests in the state store instead.

Every write replaces only the partitions of its own batch id, and batch *n*
reads only what batches before *n* wrote, so a replayed batch (after a
crash, with the checkpoint) rewrites the same rows instead of adding or
losing any. Rows that arrive for a bucket already written are appended to its
file, also after a shutdown within the same hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglake.operators import archive as A
from msglake.operators import dedup as D
from msglake.operators import messages as P
from msglake.operators import metrics as MT
from msglake.session import use_utc
from msglake.sinks.archives import frame_archives
from msglake.sinks.tables import exists, replace_partitions

FEED_SCHEMA = "seq long, shard int, received_at timestamp, sent_at timestamp, payload binary"

HISTORY = "history"
STAGING = "staging"
FILES = "files"
BUCKETS = "buckets"
COUNTERS = "counters"

# Parts of archive files; ``through`` is the last batch in a part. ``seal`` names the write and stays text.
FILES_SCHEMA = ("path string, part long, messages long, size long, modified timestamp, content binary, through long, "
                "seal string")


def ingest_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of Parquet files in ``folder`` (optionally only files matching ``pattern``)."""
    use_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def dedup_stream(raw: DataFrame) -> DataFrame:
    """Cleaned messages, each distinct message once, forever.

    The state holds one SHA-256 digest per message ever seen and has no
    watermark, so it never lets an old message back in. Within a
    micro-batch any one copy may be kept; the message bytes are the same.
    """
    return D.with_digest(P.clean_messages(raw)).dropDuplicates(["digest"])


def _read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def process_batch(raw: DataFrame, batch_id: int, out: str, rotation: str = "hourly") -> None:
    """One micro-batch of the pipeline; safe to run again with the same ``batch_id``."""
    spark = raw.sparkSession
    paths = {name: f"{out.rstrip('/')}/{name}" for name in (HISTORY, COUNTERS)}
    raw = raw.persist()
    try:
        dedup = MT.dedup_counters(P.admit_messages(raw)).select(
            F.struct(F.col("incoming").alias("dedup_incoming"), F.col("invalid").alias("dedup_invalid"),
                     "protobuf_stripped", "unique", "duplicates").alias("d")).scalar()
        counters = MT.ingest_counters(raw).select("*", dedup.alias("d")).select("*", "d.*").drop("d")
        replace_partitions(counters.withColumn("batch_id", F.lit(batch_id)), paths[COUNTERS], "batch_id")

        history = _read_before(spark, paths[HISTORY], batch_id)
        unique = D.dedup_against_history(P.clean_messages(raw), history)
        unique = unique.select(*[c for c in D.HISTORY_COLUMNS if c != "batch_id"], "shard")
        replace_partitions(unique.withColumn("batch_id", F.lit(batch_id)), paths[HISTORY], "batch_id")
        new = spark.read.parquet(paths[HISTORY]).filter(F.col("batch_id") == batch_id)

        _stage(A.assign_archive(new, rotation), out, batch_id)
        _seal(spark, out, batch_id)
    finally:
        raw.unpersist()


def _stage(bucketed: DataFrame, out: str, batch_id: int) -> None:
    """Stage a batch's rows by bucket day, and record which buckets the batch touched."""
    day = F.date_format("bucket_start", "yyyy-MM-dd")
    staged = bucketed.select("seq", "received_at", "msg", "bucket_start", "archive_name",
                             day.alias("bucket_day"), F.lit(batch_id).alias("batch_id"))
    replace_partitions(staged, f"{out.rstrip('/')}/{STAGING}", "bucket_day", "batch_id")
    index = bucketed.select("archive_name", "bucket_start", day.alias("bucket_day")).distinct()
    replace_partitions(index.withColumn("batch_id", F.lit(batch_id)), f"{out.rstrip('/')}/{BUCKETS}", "batch_id")


def _seal(spark: SparkSession, out: str, batch_id: int, closing: bool = False) -> None:
    """Write the staged rows of closed buckets that are in no file yet, as part of batch ``batch_id``.

    A bucket is closed once a newer one exists, or at the end (``closing``).
    Each written part records the last batch it covers, so rows that come for a
    bucket later on are appended to its file as further parts. A seal at the
    end has a name of its own, which no micro-batch replaces; a batch that is
    replayed after it leaves out the rows it covers. Only the days with rows to
    write are read from the staging table.
    """
    root = out.rstrip("/")
    seal = f"{batch_id:012d}" + ("-end" if closing else "")
    index = spark.read.parquet(f"{root}/{BUCKETS}").filter(F.col("batch_id") <= batch_id)
    pending = index.select("archive_name", "bucket_start", "bucket_day", "batch_id")
    if not closing:
        pending = pending.filter(F.col("bucket_start") < index.agg(F.max("bucket_start")).scalar())
    if exists(spark, f"{root}/{FILES}"):
        written = (spark.read.schema(FILES_SCHEMA).parquet(f"{root}/{FILES}").filter(F.col("seal") != seal)
                   .groupBy(F.col("path").alias("archive_name"))
                   .agg(F.max("through").alias("through"), (F.max("part") + 1).alias("parts_before")))
        pending = pending.join(written, "archive_name", "left")
    else:
        pending = pending.withColumns({"through": F.lit(-1), "parts_before": F.lit(0)})
    pending = pending.filter(F.col("batch_id") > F.coalesce("through", F.lit(-1))).select(
        "archive_name", "bucket_day", "batch_id", F.coalesce("parts_before", F.lit(0)).alias("parts_before"))
    days = [r.bucket_day for r in pending.select("bucket_day").distinct().collect()]
    if not days:
        return
    staged = spark.read.parquet(f"{root}/{STAGING}").filter(F.col("bucket_day").isin(days))
    rows = staged.join(pending.drop("bucket_day"), ["archive_name", "batch_id"])
    parts = frame_archives(rows).withColumns({"through": F.lit(batch_id).cast("long"), "seal": F.lit(seal)})
    replace_partitions(parts, f"{root}/{FILES}", "seal")


def seal_open_archives(spark: SparkSession, out: str) -> None:
    """Write all staged rows that are in no file yet (on shutdown). The stream may go on afterwards."""
    if exists(spark, f"{out.rstrip('/')}/{BUCKETS}"):
        last = spark.read.parquet(f"{out.rstrip('/')}/{BUCKETS}").agg(F.max("batch_id")).first()[0]
        if last is not None:
            _seal(spark, out, last, closing=True)


def written_files(spark: SparkSession, out: str) -> DataFrame:
    """The archive files written so far: ``file, messages, file_bytes, batch_id`` (the last batch in each)."""
    parts = spark.read.schema(FILES_SCHEMA).parquet(f"{out.rstrip('/')}/{FILES}")
    return parts.groupBy(F.col("path").alias("file")).agg(
        F.sum("messages").alias("messages"), F.sum("size").alias("file_bytes"), F.max("through").alias("batch_id"))


def run_pipeline(raw_stream: DataFrame, out: str, rotation: str = "hourly", checkpoint: str | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the whole flow on ``raw_stream``, writing under ``out``.

    The checkpoint (``<out>/_checkpoint`` by default) records which input
    each batch id covered, so a restarted query replays an unfinished batch
    with the same id and the batch's partition overwrites make it exact.
    """
    A._unit(rotation)
    writer = (raw_stream.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out, rotation))
              .option("checkpointLocation", checkpoint or os.path.join(out, "_checkpoint")))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def archive_stream(unique_stream: DataFrame, out: str, rotation: str = "hourly",
                   checkpoint: str | None = None) -> StreamingQuery:
    """Archive an already deduplicated stream (``seq, received_at, msg``): stage and seal buckets."""
    def step(df: DataFrame, batch_id: int) -> None:
        bucketed = A.assign_archive(df.select("seq", "received_at", "msg"), rotation)
        _stage(bucketed, out, batch_id)
        _seal(df.sparkSession, out, batch_id)

    return (unique_stream.writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint or os.path.join(out, "_checkpoint"))
            .trigger(availableNow=True).start())
