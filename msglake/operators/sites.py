"""Collector sites compared with their own archives and with each other.

A site's feed is cleaned as the main feed is: known types and envelopes only,
one valid envelope removed. Messages are compared by the SHA-256 of their
bytes. Copies collapse in partial aggregations before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.functions import scans
from msglake.operators.dedup import arrival_key, with_digest
from msglake.operators.messages import clean_messages
from msglake.sources.archives import read_archives

# <site>/<folders>/<name>-YYYYMMDDHHMM.gsp, optionally compressed.
_TIMED_FILE = r"(?s)^([^/]+)/.*-([0-9]{12})\.gsp(?:\.bz2)?\z"

# Lags are scanned in blocks of one second.
_SECOND = 1_000_000


def with_site_time(files: DataFrame) -> DataFrame:
    """Rows whose ``path`` names an archive, with its ``site`` and the ``opened`` time in its name."""
    opened = F.try_to_timestamp(F.regexp_extract("path", _TIMED_FILE, 2), F.lit("yyyyMMddHHmm"))
    return (files.withColumn("site", F.regexp_extract("path", _TIMED_FILE, 1)).withColumn("opened", opened)
            .where(F.col("opened").isNotNull()))


def with_bucket(rows: DataFrame, settings: DataFrame, time: str) -> DataFrame:
    """Add ``daily`` and ``bucket_start``: the UTC hour of ``time``, or its day at sites that do not rotate hourly."""
    daily = settings.groupBy("site").agg(F.max(F.col("rotation") != "hourly").alias("daily"))
    rows = rows.join(daily, "site", "left").withColumn("daily", F.coalesce("daily", F.lit(False)))
    return rows.withColumn("bucket_start", F.when(F.col("daily"), F.date_trunc("day", time))
                           .otherwise(F.date_trunc("hour", time)))


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Each site's distinct messages with their earliest arrival there: ``site, msg, digest, received_at, seq``."""
    keyed = clean_messages(feed).withColumn("_arrival", arrival_key())
    return with_digest(keyed.groupBy("site", "msg").agg(
        F.min("received_at").alias("received_at"), F.min_by("seq", "_arrival").alias("seq")))


def archived_messages(files: DataFrame) -> DataFrame:
    """Every frame of the readable archives whose names hold a time: ``site, opened, msg``."""
    return with_site_time(read_archives(files).select("path", "msg")).select("site", "opened", "msg")


def placements(arrivals: DataFrame, archived: DataFrame, settings: DataFrame) -> DataFrame:
    """Where each message of a site belongs and where it is stored.

    One row per ``site, bucket_start, digest``: ``heard`` (it belongs here by
    its first arrival), ``stored`` (archived here) and ``kept`` (archived
    somewhere at this site).
    """
    heard = with_bucket(arrivals.select("site", "digest", "received_at"), settings, "received_at")
    stored = with_bucket(with_digest(archived).select("site", "digest", "opened"), settings, "opened")
    keys = ["site", "bucket_start", "digest"]
    both = (heard.select(*keys, F.lit(True).alias("heard"), F.lit(False).alias("stored"))
            .union(stored.select(*keys, F.lit(False), F.lit(True))))
    places = both.groupBy(*keys).agg(F.max("heard").alias("heard"), F.max("stored").alias("stored"))
    # A window holds one message of one site: a row per bucket at most.
    return places.withColumn("kept", F.max("stored").over(Window.partitionBy("site", "digest")))


def linked_buckets(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Buckets with an archive that was handed over and left a symlink, so its messages cannot be read here."""
    linked = with_site_time(files.where("is_symlink").select("path"))
    return with_bucket(linked, settings, "opened").select("site", "bucket_start").distinct()


def compare_archives(places: DataFrame, linked: DataFrame) -> DataFrame:
    """Per site and bucket: messages heard, archived, matched, displaced, lost and extra."""
    heard, stored, kept = F.col("heard"), F.col("stored"), F.col("kept")
    counts = places.groupBy("site", "bucket_start").agg(
        F.count_if(heard).alias("feed_messages"),
        F.count_if(stored).alias("archived_messages"),
        F.count_if(heard & stored).alias("matched"),
        F.count_if(heard & ~stored & kept).alias("displaced"),
        F.count_if(heard & ~kept).alias("lost"),
        F.count_if(stored & ~heard).alias("extra"))
    known = counts.join(linked.withColumn("linked", F.lit(True)), ["site", "bucket_start"], "left")
    return known.select("site", "bucket_start", "feed_messages", *[
        F.when(F.col("linked").isNull(), F.col(c)).alias(c)
        for c in ("archived_messages", "matched", "displaced", "lost", "extra")])


def lost_messages(arrivals: DataFrame, places: DataFrame, linked: DataFrame, settings: DataFrame) -> DataFrame:
    """Messages that a site received and never archived, in buckets whose archives can be read."""
    lost = places.where("heard and not kept").join(linked, ["site", "bucket_start"], "left_anti")
    found = arrivals.join(lost.select("site", "digest"), ["site", "digest"], "left_semi")
    return with_bucket(found, settings, "received_at")


def name_new_archives(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``archive_name``: in each site's sealed folder, the first minute of the bucket that no file there is named for.

    Fails if a bucket has no free minute left, rather than leaving its messages out.
    """
    buckets = messages.select("site", "bucket_start", "daily").distinct()
    length = F.when(F.col("daily"), F.lit(1440)).otherwise(F.lit(60))
    minutes = buckets.withColumn("minute", F.explode(F.sequence(F.lit(0), length - 1)))
    minutes = minutes.withColumn("opened", F.timestamp_micros(F.unix_micros("bucket_start") + F.col("minute").cast("long") * (60 * _SECOND)))
    free = (minutes.join(with_site_time(files.select("path")).select("site", "opened"), ["site", "opened"], "left_anti")
            .groupBy("site", "bucket_start").agg(F.min("opened").alias("opened")))
    name = F.concat("site", F.lit("/annex/daily/"), FM.archive_name("opened"))
    return (messages.join(free, ["site", "bucket_start"], "left")
            .withColumn("archive_name", F.coalesce(name, F.raise_error(F.lit("no free archive name in this bucket")))))


def merged_days(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All sites' messages by day: a summary per day, and each distinct message under its earliest day.

    ``messages`` has ``site, day, msg`` and is read several times, so pass a stored table.
    The second result is ready for framing; its order within a day is that of a hash,
    which spreads a busy day evenly.
    """
    sites = messages.select("day", "site").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("sites"))
    heard = messages.select("day", "msg").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("heard"))
    place = F.timestamp_micros(F.unix_micros(F.col("day").cast("timestamp")) + F.pmod(F.xxhash64("msg"), F.lit(86_400 * _SECOND)))
    once = messages.groupBy("msg").agg(F.min("day").alias("day")).select(
        FM.archive_name("day").alias("archive_name"), place.alias("received_at"), F.xxhash64("msg").alias("seq"), "msg")
    return sites.join(heard, "day"), once


def _seconds(micros: Column) -> Column:
    return micros / _SECOND


def propagation_lag(feed: DataFrame) -> DataFrame:
    """Per site: messages heard, shared with other sites, heard first, and the median and longest lag in seconds.

    The median is exact: messages are counted per lag, and the counts summed
    in order of lag, in blocks, so no task holds all lags of a site.
    """
    arrivals = with_digest(clean_messages(feed)).groupBy("site", "digest").agg(F.min("received_at").alias("at"))
    everywhere = Window.partitionBy("digest")  # a row per site at most
    lags = arrivals.select(
        "site", (F.unix_micros("at") - F.unix_micros(F.min("at").over(everywhere))).alias("lag"),
        (F.count(F.lit(1)).over(everywhere) > 1).alias("shared"))
    counts = lags.groupBy("site", "shared", "lag").agg(F.count(F.lit(1)).alias("n"))
    shared = F.col("shared")
    totals = counts.groupBy("site").agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(shared, F.col("n"))), F.lit(0)).alias("shared"),
        F.coalesce(F.sum(F.when(shared & (F.col("lag") == 0), F.col("n"))), F.lit(0)).alias("heard_first"),
        _seconds(F.max(F.when(shared, F.col("lag")))).alias("max_lag"))
    ranked = scans.running_sums(counts.where(shared).drop("shared"), ["site"], "lag", {"upto": F.col("n")}, _SECOND)
    # The middle value, or the two middle ones, of the lags in order.
    low, high = [F.min(F.when(F.col("upto") * 2 >= F.col("shared") + more, F.col("lag"))) for more in (0, 1)]
    middle = ranked.join(totals.select("site", "shared"), "site").groupBy("site").agg(
        _seconds((low + high) / 2).alias("median_lag"))
    return totals.join(middle, "site", "left").select(
        "site", "messages", "shared", "heard_first", "median_lag", "max_lag")
