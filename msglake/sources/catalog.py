"""The object-store listing and the manifest as DataFrames.

Both come from inventory tables: one row per stored object, and the raw
lines the manifest tool prints. Names are taken exactly as they are:
case-sensitive, spaces and Unicode kept, no trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def list_store_objects(objects: DataFrame, as_of: Column | str | None = None,
                       folder: str = "daily") -> DataFrame:
    """Archive objects in every site's ``<site>/<folder>/``, with defaults for missing metadata.

    Folder placeholders (names ending ``/``) are skipped. A null size becomes
    0, a null time ``as_of`` (by default the newest time in the listing), a
    null hash the empty text.
    """
    listed = objects.filter((F.get(F.split("name", "/"), 1) == folder) & ~F.col("name").endswith("/"))
    if as_of is None:
        fill = objects.agg(F.max("updated")).scalar()
    else:
        fill = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return listed.select(
        "name",
        F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")).alias("size"),
        F.coalesce(F.col("updated"), fill).alias("updated"),
        F.coalesce(F.col("md5_hash"), F.lit("")).alias("md5_hash"))


def parse_manifest_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct tracked paths from ``<flags> <path>`` lines.

    Each line is stripped of surrounding white space; blank lines and lines
    of a single field (headers such as ``here`` or ``|origin``) are skipped.
    The path is everything after the first run of white space, inner spaces
    kept.
    """
    stripped = F.regexp_replace(F.col(value), r"^\s+|\s+$", "")
    path = F.regexp_extract(stripped, r"(?s)^\S+\s+(.+)$", 1)
    return (lines.select(path.alias("path")).filter(F.col("path") != "")
            .distinct())


def manifest_with_urls(paths: DataFrame, annex_files: DataFrame) -> DataFrame:
    """Manifest paths with the web URL the manifest tool knows for each, if any."""
    # The tool reports each path once, so this join adds no rows.
    urls = annex_files.select("path", "url")
    return paths.join(urls, "path", "left").select("path", "url")
