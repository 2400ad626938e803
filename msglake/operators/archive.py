"""Time buckets of the archive: which file each unique message goes to.

Files are tumbling UTC hours or days. A file's name carries the minute its
bucket starts, so a retried write reuses the name; daily names end ``0000``.
Only buckets that received a message get a file.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.functions import messages as M
from msglake.functions import scans
from msglake.operators.dedup import arrival_key

ROTATIONS = ("hourly", "daily")


def _unit(rotation: str) -> str:
    if rotation not in ROTATIONS:
        raise ValueError(f"rotation must be one of {ROTATIONS}, not {rotation!r}")
    return "hour" if rotation == "hourly" else "day"


def bucket_start(ts: Column | str, rotation: str) -> Column:
    """The UTC hour or day a time falls in."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(_unit(rotation), t)


def bucket_end(start: Column, rotation: str) -> Column:
    """The end of a bucket: its start plus one hour or one day."""
    return start + (F.expr("INTERVAL 1 HOUR") if rotation == "hourly" else F.expr("INTERVAL 1 DAY"))


def assign_archive(df: DataFrame, rotation: str = "hourly", naming: str = "bucket",
                   ts: str = "received_at") -> DataFrame:
    """Add ``bucket_start``, ``bucket_end`` and ``archive_name``.

    ``naming="bucket"`` names a file after its bucket's first minute.
    ``naming="first_message"`` names it after the minute of its first
    message instead, as a collector that opens files lazily does.
    """
    start = bucket_start(ts, rotation)
    out = df.withColumn("bucket_start", start).withColumn("bucket_end", bucket_end(F.col("bucket_start"), rotation))
    if naming == "bucket":
        return out.withColumn("archive_name", FM.archive_name("bucket_start"))
    if naming != "first_message":
        raise ValueError("naming must be 'bucket' or 'first_message'")
    if rotation == "daily":
        return out.withColumn("archive_name", FM.archive_name("bucket_start"))
    first = out.groupBy("bucket_start").agg(F.min(ts).alias("_first"))
    out = out.join(first, "bucket_start")
    return out.withColumn("archive_name", FM.archive_name(F.date_trunc("minute", "_first"))).drop("_first")


def archive_stats(unique: DataFrame, rotation: str = "hourly") -> DataFrame:
    """Per archive file: messages, payload bytes, and the file's size on disk.

    ``file_bytes`` is the 4-byte header plus, per message, its length prefix
    and body. A partial aggregation, so a busy hour costs no more than a quiet one.
    """
    bucketed = assign_archive(unique, rotation)
    return (bucketed.groupBy("archive_name", "bucket_start")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.length("msg")).cast("long").alias("payload_bytes"),
                 (F.sum(M.frame_bytes("msg")) + 4).cast("long").alias("file_bytes"))
            .select("archive_name", "bucket_start", "messages", "payload_bytes", "file_bytes"))


# One minute of arrival-key units (microseconds shifted past the sequence number).
_MINUTE_OF_ARRIVAL = Decimal(60_000_000) * Decimal(2 ** 64)


def running_archive_totals(bucketed: DataFrame) -> DataFrame:
    """Count and size of the open file after each message, restarting at rotation.

    The running totals are block scans over minutes of arrival within each
    file, so the busiest hour is spread over many tasks instead of one.
    """
    keyed = bucketed.withColumn("_arrival", arrival_key())
    out = scans.running_sums(keyed, ["archive_name"], "_arrival",
                             {"file_messages": F.lit(1).cast("long"), "_frames": M.frame_bytes("msg")},
                             block=_MINUTE_OF_ARRIVAL)
    return out.withColumn("file_bytes", (F.col("_frames") + 4).cast("long")).drop("_frames", "_arrival")


def open_archive_status(unique: DataFrame, rotation: str, as_of) -> DataFrame:
    """The newest file as of ``as_of``: its name, totals, next rotation and time left.

    ``as_of`` is a time, its text, or a column (such as a scalar subquery).
    The next rotation is the first bucket boundary strictly after ``as_of``.
    """
    as_of_col = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp")
    upto = unique.filter(F.col("received_at") <= as_of_col)
    stats = archive_stats(upto, rotation)
    newest = stats.agg(F.max_by(F.struct("archive_name", "messages", "payload_bytes", "file_bytes"),
                                "bucket_start").alias("f"))
    nxt = bucket_end(bucket_start(as_of_col, rotation), rotation)
    secs = (F.unix_seconds(nxt) - F.unix_seconds(as_of_col)).cast("long")
    return newest.select(
        F.col("f.archive_name").alias("current_file"),
        F.coalesce(F.col("f.messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.col("f.file_bytes"), F.lit(0)).alias("file_bytes"),
        FM.readable_size(F.coalesce(F.col("f.file_bytes"), F.lit(0))).alias("file_size"),
        nxt.alias("next_rotation"),
        secs.alias("seconds_to_rotation"),
        FM.duration_text(secs).alias("time_to_rotation"))
