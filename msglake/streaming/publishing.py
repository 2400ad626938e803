"""The uploader as a stream: publish archive files as they appear, and keep trying those that fail.

Each micro-batch is one cycle. It takes the archive files that arrived and those
that failed before, compresses and hashes them, and writes every outcome with the
file's bytes to ``objects`` in one step, so an interrupted cycle leaves no object
without its outcome. From there the cycle adds the new targets to ``manifest`` and
its counts to ``runs``.

All three tables are partitioned by cycle. A cycle replaces its own partition only
and leaves out what other cycles published, so replays, restarts and retries in
any order publish a file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglake.operators import uploads as U
from msglake.operators.registration import prepare_uploads
from msglake.sinks.tables import exists, replace_partitions

OBJECTS = "objects"
MANIFEST = "manifest"
RUNS = "runs"
OBJECTS_SCHEMA = ("path string, target string, ok boolean, error string, size long, md5_hash string, content binary, "
                  "site string, needs_compression boolean, updated timestamp, cycle string")
MANIFEST_SCHEMA = "path string, url string, cycle string"
_START = "start"  # the manifest's partition with the paths tracked before the first cycle


def _objects(spark: SparkSession, out: str) -> DataFrame:
    """Every outcome so far; no rows before the first cycle."""
    path = f"{out}/{OBJECTS}"
    return spark.read.schema(OBJECTS_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], OBJECTS_SCHEMA)


def start_manifest(tracked: DataFrame, out: str) -> None:
    """Begin the manifest in ``out`` with the ``tracked`` paths, unless it exists already."""
    if not exists(tracked.sparkSession, f"{out}/{MANIFEST}/cycle={_START}/_SUCCESS"):
        first = tracked.select("path", F.lit(None).cast("string").alias("url")).distinct()
        first.write.mode("overwrite").parquet(f"{out}/{MANIFEST}/cycle={_START}")


def publish_cycle(arrived: DataFrame | None, cycle: str, out: str, base_url: str) -> None:
    """Publish the pending files among ``arrived`` and those that failed in other cycles."""
    spark = arrived.sparkSession if arrived is not None else SparkSession.active()
    others = _objects(spark, out).where(F.col("cycle") != cycle)
    columns = ("path", "site", "needs_compression", "content")
    # The latest bytes of each failed file; unreadable ones have none.
    held = others.where("not ok").groupBy("path").agg(
        F.max_by(F.struct("site", "needs_compression", "content"), "cycle").alias("file")).select("path", "file.*")
    if arrived is not None:
        fresh = U.pending_files(arrived).select(*columns).dropDuplicates(["path"])
        held = fresh.unionByName(held.join(fresh.select("path"), "path", "left_anti").select(*columns))
    todo = held.join(others.where("ok").select("path").distinct(), "path", "left_anti")
    todo = todo.withColumn("target", U.upload_target(F.col("site"), F.col("path"), F.col("needs_compression")))
    done = prepare_uploads(todo).withColumns({
        "site": F.substring_index("path", "/", 1), "needs_compression": ~F.col("path").endswith(".bz2"),
        "updated": F.current_timestamp(), "cycle": F.lit(cycle)})
    replace_partitions(done, f"{out}/{OBJECTS}", "cycle")

    published = _objects(spark, out).where(F.col("cycle") == cycle)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out}/{MANIFEST}")
    added = (published.where("ok").select(F.col("target").alias("path")).distinct()
             .join(manifest.where(F.col("cycle") != cycle).select("path"), "path", "left_anti")
             .select("path", F.concat(F.lit(base_url), "path").alias("url"), F.lit(cycle).alias("cycle")))
    replace_partitions(added, f"{out}/{MANIFEST}", "cycle")
    attempts = published.select(F.col("site").alias("run_id"), "site", F.col("updated").alias("started_at"), "ok",
                                F.substring_index("target", "/", -1).alias("name"))
    replace_partitions(U.run_summary(attempts).drop("run_id").withColumn("cycle", F.lit(cycle)), f"{out}/{RUNS}", "cycle")


def retry_failed(spark: SparkSession, out: str, base_url: str) -> None:
    """One more cycle for the files that failed, without waiting for new ones."""
    outcomes = _objects(spark, out).groupBy("path").agg(F.bool_or("ok").alias("ok"), F.max("cycle").alias("cycle"))
    failed = outcomes.agg(F.count_if(~F.col("ok")).alias("files"), F.max("cycle").alias("last")).first()
    if failed["files"]:
        publish_cycle(None, failed["last"] + "r", out, base_url)  # sorts behind the last cycle, before the next


def publish_stream(files: DataFrame, tracked: DataFrame, out: str, base_url: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Publish from a stream of archive files (path, is_symlink, size, content) into ``out``.

    The manifest starts with the ``tracked`` paths. Files that failed in an
    earlier run are tried first. By default the query ends when it has seen all
    files; with ``processing_time`` it looks for new ones at that interval.
    """
    spark = files.sparkSession
    start_manifest(tracked, out)
    retry_failed(spark, out, base_url)
    writer = (files.writeStream
              .foreachBatch(lambda batch, number: publish_cycle(batch, f"{number:012d}", out, base_url))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def published_objects(spark: SparkSession, out: str) -> DataFrame:
    """The store: name, size, updated, md5_hash and content of each target, the first one published."""
    objects = _objects(spark, out).where("ok")
    first = objects.groupBy("target").agg(F.min(F.struct("cycle", "path")).alias("first")).select("target", "first.*")
    return objects.join(first, ["target", "cycle", "path"]).select(
        F.col("target").alias("name"), "size", "updated", "md5_hash", "content")


def link_published(files: DataFrame, out: str) -> DataFrame:
    """``files`` with every published one as a link to its tracked copy, which takes it off the pending list."""
    done = _objects(files.sparkSession, out).where("ok").select("path", F.lit(True).alias("_done")).distinct()
    linked = F.col("is_symlink") | F.col("_done").isNotNull()
    return files.join(done, "path", "left").withColumn("is_symlink", linked).drop("_done").select(*files.columns)


def publishing_state(files: DataFrame, out: str) -> DataFrame:
    """Where each archive file of ``files`` stands: path, target, published, already_tracked, error.

    ``published``: its bytes were copied, and its target is in the store and the
    manifest. ``already_tracked``: the manifest had the target before the first
    cycle. ``error`` is that of the latest attempt, null once published or untried.
    """
    spark = files.sparkSession
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out}/{MANIFEST}").groupBy(F.col("path").alias("target")).agg(
        F.bool_or(F.col("cycle") == _START).alias("at_start"))
    outcomes = _objects(spark, out).groupBy("path").agg(F.bool_or("ok").alias("ok"), F.max_by("error", "cycle").alias("error"))
    target = U.upload_target(F.col("site"), F.col("path"), F.col("needs_compression"))
    pending = U.pending_files(files).select("path", target.alias("target"))
    published = F.coalesce(F.col("ok"), F.lit(False)) & F.col("at_start").isNotNull()
    return pending.join(outcomes, "path", "left").join(manifest, "target", "left").select(
        "path", "target", published.alias("published"), F.coalesce("at_start", F.lit(False)).alias("already_tracked"),
        F.when(~published, F.col("error")).alias("error"))
