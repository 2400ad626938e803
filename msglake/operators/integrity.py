"""Checks across the archive folders, the store and the manifest.

Duplicate audit, checksum verification, recovery decisions for open files,
a three-way position of every archive file, and missing buckets in the
store. Everything after the file decoding is built-in: hashes, regular
expressions, partial aggregations and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.functions import messages as M
from msglake.sources import archives as SA

# <site>/<folders>/<gossip-YYYYMMDDHHMM.gsp>, optionally compressed.
_UNIT = r"(gossip-[0-9]{12}\.gsp)"
TEMP_FILE = r"^([^/]+)/temp/" + _UNIT + r"(\.bz2)?$"
SEALED_FILE = r"^([^/]+)/annex/daily/" + _UNIT + r"(\.bz2)?$"
STORE_FILE = r"^([^/]+)/daily/" + _UNIT + r"\.bz2$"
MANIFEST_FILE = r"^([^/]+)/daily/(?:[0-9]{4}/)?" + _UNIT + r"\.bz2$"
STORE_ARCHIVE = r"^([^/]+)/daily/gossip-([0-9]{12})\.gsp\.bz2\z"

# Local states of an archive file, weakest first: a later one wins.
LOCAL_STATES = ("none", "open", "sealed", "compressed", "linked")


def duplicate_audit(records: DataFrame) -> DataFrame:
    """Messages stored in more than one frame: digest, type, copies, files, least path.

    Two partial aggregations: per (message, file), then per message, so a
    message stored a million times moves as one row per task and file.
    """
    per_file = (records.select(F.unhex(F.sha2("msg", 256)).alias("digest"),
                               M.message_type("msg").alias("msg_type"), "path")
                .groupBy("digest", "msg_type", "path").agg(F.count(F.lit(1)).alias("n")))
    per_msg = per_file.groupBy("digest", "msg_type").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"))
    return per_msg.filter(F.col("copies") > 1).select(
        "digest", "msg_type", F.col("copies").cast("long"), F.col("files").cast("long"), "first_path")


def verify_checksums(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Local compressed archives against the MD5 the store lists for their uploads."""
    local = files.filter(~F.col("is_symlink") & F.col("path").rlike(r"^[^/]+/annex/daily/[^/]+\.gsp\.bz2\z"))
    local = local.select("path",
                         F.concat(FM.first_segment("path"), F.lit("/daily/"), FM.basename("path")).alias("name"),
                         F.base64(F.unhex(F.md5("content"))).alias("local_md5"))
    store = objects.select(F.col("name"), F.col("md5_hash").alias("store_md5"))
    joined = local.join(store, "name")
    status = (F.when(F.col("store_md5").isNull() | (F.col("store_md5") == ""), "unknown")
              .when(F.col("store_md5") == F.col("local_md5"), "match").otherwise("mismatch"))
    return joined.select("path", "name", "local_md5", "store_md5", status.alias("status"))


def recovery_actions(audit: DataFrame) -> DataFrame:
    """What to do with each open file after a stop: keep, trim, discard or quarantine."""
    action = (F.when(F.col("status").isin(SA.EMPTY, SA.BAD_HEADER), "discard")
              .when(F.col("status") == SA.TRUNCATED, "trim")
              .when(F.col("status") == SA.OK, "keep").otherwise("quarantine"))
    return audit.select("path", "status", "messages", "valid_bytes", action.alias("action"))


def three_way(files: DataFrame, objects: DataFrame, paths: DataFrame) -> DataFrame:
    """Per site and archive file name: local state, in the store, in the manifest.

    The three sources are reduced to keys and unioned, then one aggregation
    decides each unit: a single shuffle whatever the number of sources.
    """
    rank = {s: i for i, s in enumerate(LOCAL_STATES)}
    temp = F.regexp_extract("path", TEMP_FILE, 2)
    sealed = F.regexp_extract("path", SEALED_FILE, 2)
    bz = F.regexp_extract("path", SEALED_FILE, 3)
    local_rank = (F.when(temp != "", rank["open"])
                  .when((sealed != "") & F.col("is_symlink"), rank["linked"])
                  .when((sealed != "") & (bz != ""), rank["compressed"])
                  .when(sealed != "", rank["sealed"]))
    local = files.select(
        F.when(temp != "", F.regexp_extract("path", TEMP_FILE, 1)).otherwise(F.regexp_extract("path", SEALED_FILE, 1))
        .alias("site"),
        F.when(temp != "", temp).otherwise(sealed).alias("file"),
        local_rank.alias("local_rank"), F.lit(False).alias("in_store"), F.lit(False).alias("in_manifest"))
    store = objects.select(F.regexp_extract("name", STORE_FILE, 1).alias("site"),
                           F.regexp_extract("name", STORE_FILE, 2).alias("file"),
                           F.lit(None).cast("int").alias("local_rank"), F.lit(True).alias("in_store"),
                           F.lit(False).alias("in_manifest"))
    manifest = paths.select(F.regexp_extract("path", MANIFEST_FILE, 1).alias("site"),
                            F.regexp_extract("path", MANIFEST_FILE, 2).alias("file"),
                            F.lit(None).cast("int").alias("local_rank"), F.lit(False).alias("in_store"),
                            F.lit(True).alias("in_manifest"))
    units = local.unionByName(store).unionByName(manifest).filter(F.col("file") != "")
    agg = units.groupBy("site", "file").agg(
        F.max("local_rank").alias("r"), F.max("in_store").alias("in_store"), F.max("in_manifest").alias("in_manifest"))
    local_state = F.lit("none")
    for name, i in rank.items():
        local_state = F.when(F.col("r") == i, name).otherwise(local_state)
    return agg.select("site", "file", local_state.alias("local"), "in_store", "in_manifest")


def gap_buckets(listing: DataFrame) -> DataFrame:
    """Hours (or days, for daily sites) inside each site's span with no archive object.

    The span of a site is at most the length of its log in hours, so the
    generated bucket list per site is bounded by time, not by data volume.
    """
    arch = listing.select(F.regexp_extract("name", STORE_ARCHIVE, 1).alias("site"),
                          F.regexp_extract("name", STORE_ARCHIVE, 2).alias("stamp"))
    arch = arch.filter(F.col("stamp") != "").withColumn("t", F.try_to_timestamp("stamp", F.lit("yyyyMMddHHmm")))
    arch = arch.filter(F.col("t").isNotNull())
    sites = arch.groupBy("site").agg(F.min(F.col("stamp").endswith("0000")).alias("daily"),
                                     F.min("t").alias("lo"), F.max("t").alias("hi"))
    spans = sites.select(
        "site", F.when(F.col("daily"), "daily").otherwise("hourly").alias("rotation"),
        F.when(F.col("daily"), F.date_trunc("day", "lo")).otherwise(F.date_trunc("hour", "lo")).alias("lo"),
        F.when(F.col("daily"), F.date_trunc("day", "hi")).otherwise(F.date_trunc("hour", "hi")).alias("hi"),
        F.when(F.col("daily"), F.expr("INTERVAL 1 DAY")).otherwise(F.expr("INTERVAL 1 HOUR")).alias("step"))
    expected = spans.select("site", "rotation",
                            F.explode(F.sequence("lo", "hi", "step")).alias("bucket_start"))
    present = (arch.join(spans.select("site", "rotation"), "site")
               .select("site", F.when(F.col("rotation") == "daily", F.date_trunc("day", "t"))
                       .otherwise(F.date_trunc("hour", "t")).alias("bucket_start")).distinct())
    return expected.join(present, ["site", "bucket_start"], "left_anti").select("site", "rotation", "bucket_start")
