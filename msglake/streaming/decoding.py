"""Archive files decoded as they arrive, into a table of messages that can be queried by day.

Each micro-batch decodes its new files once and writes ``messages`` in one step,
partitioned by whether a message could be decoded, by its archive's day and by
batch. Messages that cannot be decoded are set aside there with their bytes. A
replayed batch replaces its own partitions, and a file whose path an earlier batch
decoded is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglake.operators.network import message_fields
from msglake.sinks.tables import exists, replace_partitions
from msglake.sources.archives import archive_files, read_archives

MESSAGES = "messages"
FILES = "files"
FIELDS = ("chain binary, channel binary, node_1 binary, node_2 binary, direction int, enabled boolean, fee_base long, "
          "fee_rate long, node binary, alias string, color string, sent_at timestamp")
MESSAGES_SCHEMA = (f"path string, ordinal long, msg_type string, {FIELDS}, raw binary, decoded boolean, "
                   "archive_day date, batch long")


def archive_day(path: str) -> F.Column:
    """The day in the first 8 of the 12 digits that end an archive's name; null without them."""
    return F.try_to_timestamp(F.regexp_extract(path, r"(?s)([0-9]{8})[0-9]{4}\.gsp(?:\.bz2)?\z", 1), F.lit("yyyyMMdd")).cast("date")


def decode_batch(arrived: DataFrame, number: int, out: str) -> None:
    """Decode the archives among ``arrived`` whose paths no other batch has decoded."""
    spark, done = arrived.sparkSession, f"{out}/{FILES}"
    fresh = archive_files(arrived).select("path", "is_symlink", "content").dropDuplicates(["path"])
    if exists(spark, done):
        others = spark.read.schema("path string, batch long").parquet(done).where(F.col("batch") != number)
        fresh = fresh.join(others.select("path"), "path", "left_anti")
    fields = message_fields(read_archives(fresh).select("path", "ordinal", "msg"))
    rows = fields.withColumns({"raw": F.when(~F.col("decoded"), F.col("msg")), "archive_day": archive_day("path"),
                               "batch": F.lit(number).cast("long")}).drop("msg")
    replace_partitions(rows, f"{out}/{MESSAGES}", "decoded", "archive_day", "batch")
    replace_partitions(fresh.select("path", F.lit(number).cast("long").alias("batch")), done, "batch")


def decode_stream(files: DataFrame, out: str, processing_time: str | None = None) -> StreamingQuery:
    """Decode a stream of archive files (path, is_symlink, content) into ``out``.

    By default the query ends when it has seen all files; with
    ``processing_time`` it looks for new ones at that interval.
    """
    writer = (files.writeStream.foreachBatch(lambda batch, number: decode_batch(batch, number, out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def decoded_messages(spark: SparkSession, out: str) -> DataFrame:
    """All messages decoded so far, and with ``decoded`` false those set aside; filter by ``archive_day`` to read few files."""
    path = f"{out}/{MESSAGES}"
    return spark.read.schema(MESSAGES_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], MESSAGES_SCHEMA)
