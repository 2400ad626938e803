"""Streaming jobs over a deployment folder's feed, run to completion.

Each job starts a Structured Streaming query on the feed table with an
``availableNow`` trigger, waits for it to finish, and returns what it wrote.
The same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake import tables
from msglake.plans import catalog as PC
from msglake.session import run_folder
from msglake.streaming import decoding as DC
from msglake.streaming import pipeline as SP
from msglake.streaming import publishing as PB
from msglake.streaming import silence as SL

# A pattern rather than a path: it also matches a table stored as one file.
FEED_FILES = "gossip_feed.parque[t]"
ARCHIVE_FILES = "archive_files.parque[t]"
SERVICE_EVENTS = "service_events.parque[t]"


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The deployment folder's feed table read as a stream."""
    return SP.ingest_stream(spark, f"{root.rstrip('/')}/{FEED_FILES}")


def dedup_stream(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Stream the feed through cleaning and never-expiring dedup into a table of unique messages."""
    out = dest or run_folder(spark, "dedup_stream")
    unique = SP.dedup_stream(feed_stream(spark, root)).select("seq", "received_at", "msg", "msg_type", "unwrapped",
                                                              "digest")
    query = (unique.writeStream.format("parquet").option("path", f"{out}/unique")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/unique")


def run_pipeline(spark: SparkSession, root: str, dest: str | None = None, rotation: str = "hourly") -> DataFrame:
    """The whole collector flow over the feed; seals the open bucket at the end.

    Returns the archive files written: ``file, messages, file_bytes, batch_id``.
    """
    out = dest or run_folder(spark, "run_pipeline")
    query = SP.run_pipeline(feed_stream(spark, root), out, rotation)
    query.awaitTermination()
    SP.seal_open_archives(spark, out)
    return SP.written_files(spark, out)


def pipeline_counters(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Per micro-batch stage counters of the streaming flow."""
    out = dest or run_folder(spark, "pipeline_counters")
    SP.run_pipeline(feed_stream(spark, root), out).awaitTermination()
    return spark.read.parquet(f"{out}/{SP.COUNTERS}")


def ingest_stream(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into an append-only raw table, resuming from its checkpoint."""
    out = dest or run_folder(spark, "ingest_stream")
    query = (feed_stream(spark, root).writeStream.format("parquet").option("path", f"{out}/raw")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/raw")


def archive_stream(spark: SparkSession, root: str, dest: str | None = None, rotation: str = "hourly") -> DataFrame:
    """Archive the streaming dedup's output as a stream: stage by bucket, seal closed buckets, then the open one.

    Returns the archive files written: ``file, messages, file_bytes, batch_id``.
    """
    out = dest or run_folder(spark, "archive_stream")
    unique = dedup_stream(spark, root, dest=f"{out}/dedup")
    stream = spark.readStream.schema(unique.schema).parquet(f"{out}/dedup/unique")
    query = SP.archive_stream(stream, f"{out}/archive", rotation)
    query.awaitTermination()
    SP.seal_open_archives(spark, f"{out}/archive")
    return SP.written_files(spark, f"{out}/archive")


def publish_continuously(spark: SparkSession, root: str, dest: str | None = None,
                         base_url: str = PC.DEFAULT_BASE_URL) -> DataFrame:
    """Publish archive files as they appear in the folders, and report where each one stands.

    Store, manifest and cycle summaries stay in ``dest``; a further run there
    takes only new files and those that failed.
    """
    out = dest or run_folder(spark, "publish_continuously")
    files = tables.load(spark, root, "archive_files", "path", "size", "modified", "is_symlink", "content")
    arriving = spark.readStream.schema(files.schema).parquet(f"{root.rstrip('/')}/{ARCHIVE_FILES}")
    PB.publish_stream(arriving, PC.manifest_paths(spark, root), out, base_url).awaitTermination()
    return PB.publishing_state(files.drop("content"), out)


def decode_archives(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Every archived message with its channel, node and fee fields, decoded as the files arrive.

    The table stays in ``dest``, partitioned by day; a further run there decodes only new files.
    """
    out = dest or run_folder(spark, "decode_archives")
    files = tables.load(spark, root, "archive_files", "path", "is_symlink", "content")
    arriving = spark.readStream.schema(files.schema).parquet(f"{root.rstrip('/')}/{ARCHIVE_FILES}")
    DC.decode_stream(arriving, out).awaitTermination()
    return DC.decoded_messages(spark, out).select(
        "path", "ordinal", "archive_day", "msg_type", "decoded", "chain", "channel", "node_1", "node_2", "direction",
        "enabled", "fee_base", "fee_rate", "node", "alias", "color", "sent_at")


def silent_services(spark: SparkSession, root: str, dest: str | None = None, silence: str = SL.DEFAULT_SILENCE) -> DataFrame:
    """Periods in which a service that claims to run gave no sign of life for longer than ``silence``.

    What is known of each service stays in ``dest``; a further run there goes on from it.
    """
    out = dest or run_folder(spark, "silent_services")
    events = tables.load(spark, root, "service_events", "seq", "ts", "site", "service", "kind", "status")
    arriving = spark.readStream.schema(events.schema).parquet(f"{root.rstrip('/')}/{SERVICE_EVENTS}")
    SL.watch_stream(arriving, out, silence).awaitTermination()
    return SL.silences(spark, out, silence)


# --- The same result in SQL --------------------------------------------------

PUBLISH_CONTINUOUSLY_SQL = r"""
WITH tracked AS (""" + PC.MANIFEST_PATHS_SQL + r"""),
pending AS (
  SELECT path, content, split_part(path, '/', 1) || '/daily/' || regexp_extract(path, '[^/]*$')
         || CASE WHEN ends_with(path, '.gsp') THEN '.bz2' ELSE '' END AS target
  FROM archive_files
  WHERE NOT is_symlink AND regexp_matches(path, '^[^/]+/annex/daily/gossip-[^/]*\.gsp(\.bz2)?$'))
SELECT path, target, content IS NOT NULL AS published, target IN (SELECT path FROM tracked) AS already_tracked,
       CASE WHEN content IS NULL THEN 'OSError: file is unreadable: no content' END AS error
FROM pending"""
