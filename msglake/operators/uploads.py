"""Publishing bookkeeping: pending archive files, upload plans, run summaries.

All are projections, one partial aggregation, or a numbering that avoids a
single-task window (``msglake.functions.ordering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.functions.ordering import with_position

# Sealed archive files sit directly in <site>/annex/daily/.
SEALED_DIR = r"^[^/]+/annex/daily/[^/]+$"
PLAIN_NAME = r"^gossip-.*\.gsp\z"
COMPRESSED_NAME = r"^gossip-.*\.gsp\.bz2\z"


def pending_files(files: DataFrame) -> DataFrame:
    """Regular sealed files named like archives, plain (to compress) or compressed, with all their columns."""
    name = FM.basename("path")
    plain = name.rlike(PLAIN_NAME)
    return (files.filter(~F.col("is_symlink") & F.col("path").rlike(SEALED_DIR)
                         & (plain | name.rlike(COMPRESSED_NAME)))
            .withColumns({"site": FM.first_segment("path"), "needs_compression": plain}))


def pending_archives(files: DataFrame) -> DataFrame:
    """Archive files waiting to be published. Content is not checked. Plain files come first, then by path."""
    pending = pending_files(files).select("path", "site", "size", "needs_compression")
    return with_position(pending, [F.col("needs_compression").desc(), F.col("path")])


def upload_target(site: F.Column, path: F.Column, needs_compression: F.Column) -> F.Column:
    """``<site>/daily/<file name>``, with ``.bz2`` added when it is compressed on the way."""
    return F.concat(site, F.lit("/daily/"), FM.basename(path),
                    F.when(needs_compression, F.lit(FM.COMPRESSED_SUFFIX)).otherwise(F.lit("")))


def plan_uploads(pending: DataFrame, base_url: str) -> DataFrame:
    """Store target, URL and action of each pending file; nothing is written."""
    target = upload_target(F.col("site"), F.col("path"), F.col("needs_compression"))
    return pending.select(
        "path", target.alias("target"), F.concat(F.lit(base_url), target).alias("url"),
        F.when(F.col("needs_compression"), "compress_and_upload").otherwise("upload").alias("action"))


def run_summary(attempts: DataFrame) -> DataFrame:
    """Per publish run: pending, succeeded and failed counts, failed names, status."""
    failed = ~F.col("ok")
    return attempts.groupBy("run_id").agg(
        F.min("site").alias("site"),
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("ok")).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.sort_array(F.collect_list(F.when(failed, F.col("name")))).alias("failed_names"),
    ).withColumn("status", F.when(F.col("failed") > 0, "error").otherwise("ok"))


def failed_to_retry(attempts: DataFrame) -> DataFrame:
    """Files whose latest attempt failed, with attempt count and last error.

    ``x.gsp`` and ``x.gsp.bz2`` are one file. Latest is the greatest
    ``started_at``, ties broken by the greatest ``attempt_id``.
    """
    file = F.regexp_replace("name", r"\.bz2$", "")
    latest = F.max(F.struct("started_at", "attempt_id", "ok", "error")).alias("last")
    per_file = attempts.groupBy("site", file.alias("file")).agg(latest, F.count(F.lit(1)).alias("attempts"))
    return per_file.filter(~F.col("last.ok")).select(
        "site", "file", "attempts", F.col("last.error").alias("last_error"),
        F.col("last.started_at").alias("last_attempt_at"))
