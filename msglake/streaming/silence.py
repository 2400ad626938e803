"""Services that claim to run but have fallen silent, watched as their events arrive.

Each micro-batch compares consecutive events of every service, the first of them with
the last one of earlier batches. It writes the silences that ended to ``ended`` and
then every service's last event to ``latest``, with the newest time in the log. A
silence that lasts is one between a service's last event and that time, so it shows
as soon as the log has moved on, and is never taken back.

Both tables are partitioned by batch, and a batch reads only the ``latest`` of the one
before it, so a replay or a restart gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglake.functions import scans
from msglake.operators.services import KEYS, REGISTERED_SERVICES
from msglake.sinks.tables import exists, replace_partitions

ENDED = "ended"
LATEST = "latest"
ENDED_SCHEMA = "last_seq long, site string, service string, silent_since timestamp, resumed_at timestamp, batch long"
LATEST_SCHEMA = "site string, service string, seq long, ts timestamp, status string, clock timestamp, batch long"
DEFAULT_SILENCE = "6 hours"


def _latest(spark: SparkSession, out: str, before: int) -> DataFrame:
    """Each service's last event in the batches below ``before``; the row without a service has only the newest time."""
    path = f"{out}/{LATEST}"
    if not exists(spark, path):
        return spark.createDataFrame([], LATEST_SCHEMA)
    rows = spark.read.schema(LATEST_SCHEMA).parquet(path).where(F.col("batch") < before)
    return rows.where(F.col("batch") == (rows.agg(F.max("batch")).first()[0] or 0))


def with_status(events: DataFrame) -> DataFrame:
    """Add ``after``: the service's status once the event is known.

    A status event sets it, a message after an error turns it into ``running``,
    and a service that never reported one is ``stopped``.
    """
    told = events.withColumn("_told", F.when(F.col("kind") == "status", F.struct("status")))
    told = scans.last_before(told, KEYS, "seq", "_told", "_last", inclusive=True)
    restored = (F.col("kind") == "message") & (F.col("_last.status") == "error")
    after = F.when(F.col("_last").isNull(), "stopped").when(restored, "running").otherwise(F.col("_last.status"))
    return told.withColumn("after", after).drop("_told", "_last")


def watch_batch(arrived: DataFrame, number: int, out: str, silence: str = DEFAULT_SILENCE) -> None:
    """Compare the events of one batch with each other and with what came before."""
    known = _latest(arrived.sparkSession, out, number)
    events = (arrived.where(F.col("service").isin(*REGISTERED_SERVICES)).dropDuplicates(["seq"])
              .select(*KEYS, "seq", "ts", "kind", "status"))
    # The last event of earlier batches stands for all of them: its status is the one after it.
    earlier = known.where("service is not null").select(*KEYS, "seq", "ts", F.lit("status").alias("kind"), "status")
    rows = with_status(events.unionByName(earlier)).withColumns({"_back": -F.col("seq"), "_at": F.struct("ts")})
    rows = scans.last_before(rows, KEYS, "_back", "_at", "next")
    late = F.col("next.ts") > F.col("ts") + F.expr(f"INTERVAL {silence}")
    ended = rows.where((F.col("after") == "running") & late).select(
        F.col("seq").alias("last_seq"), *KEYS, F.col("ts").alias("silent_since"), F.col("next.ts").alias("resumed_at"),
        F.lit(number).cast("long").alias("batch"))
    replace_partitions(ended, f"{out}/{ENDED}", "batch")
    last = rows.where("next is null").select(*KEYS, "seq", "ts", F.col("after").alias("status"))
    newest = arrived.select("ts").union(known.select("clock")).agg(F.max("ts").alias("clock"))
    clock = newest.select(*[F.lit(None).cast(t).alias(c) for c, t in (
        ("site", "string"), ("service", "string"), ("seq", "long"), ("ts", "timestamp"), ("status", "string"))], "clock")
    latest = last.withColumn("clock", F.lit(None).cast("timestamp")).unionByName(clock)
    replace_partitions(latest.withColumn("batch", F.lit(number).cast("long")), f"{out}/{LATEST}", "batch")


def watch_stream(events: DataFrame, out: str, silence: str = DEFAULT_SILENCE, processing_time: str | None = None) -> StreamingQuery:
    """Watch a stream of service events (seq, ts, site, service, kind, status), in order of seq, and keep its findings in ``out``.

    By default the query ends when it has seen all events; with
    ``processing_time`` it looks for new ones at that interval.
    """
    writer = (events.writeStream.foreachBatch(lambda batch, number: watch_batch(batch, number, out, silence))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def silences(spark: SparkSession, out: str, silence: str = DEFAULT_SILENCE) -> DataFrame:
    """Every silence so far: last_seq, site, service, silent_since, and resumed_at, which is null while it lasts."""
    path, columns = f"{out}/{ENDED}", ["last_seq", *KEYS, "silent_since", "resumed_at"]
    ended = spark.read.schema(ENDED_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], ENDED_SCHEMA)
    latest = _latest(spark, out, 1 << 62)
    clock = latest.agg(F.max("clock")).scalar()
    lasting = latest.where((F.col("status") == "running") & (clock > F.col("ts") + F.expr(f"INTERVAL {silence}"))).select(
        F.col("seq").alias("last_seq"), *KEYS, F.col("ts").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
    return ended.select(*columns).union(lasting.select(*columns))
