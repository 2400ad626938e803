"""Loading the input tables of a collector deployment.

A deployment keeps each input as a Parquet table in one folder:
``gossip_feed``, ``archive_files``, ``store_objects``, ``manifest_lines``,
``annex_files``, ``metric_events``, ``service_events``, ``upload_attempts``,
``register_requests``, ``site_settings`` and ``site_feed``. Jobs select only the columns they use, so the
Parquet scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake.session import use_utc

TABLES = (
    "gossip_feed", "archive_files", "store_objects", "manifest_lines", "annex_files",
    "metric_events", "service_events", "upload_attempts", "register_requests",
    "site_settings", "site_feed",
)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives in a deployment folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``root``, keeping only ``columns`` if given.

    Every time in these tables is UTC, and so are archive names and buckets,
    so the session's time zone is set to UTC first.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
