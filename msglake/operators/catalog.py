"""Reconciling the object-store listing with the manifest.

Every operator is an equi-join on a name (left, anti, semi or full outer)
followed by projections or one aggregate. Adaptive execution measures the
smaller side at run time and broadcasts it only when it is small; otherwise
the join shuffles both sides on the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.functions.ordering import top_with_position


def describe_objects(objects: DataFrame, base_url: str, *keep: str) -> DataFrame:
    """File name, readable size (GB with two decimals), URL, display time and short hash.

    ``keep`` names further input columns to carry along.
    """
    return objects.select(
        "name", *keep,
        FM.basename("name").alias("filename"),
        FM.readable_size("size", gb_decimals=2).alias("size_human"),
        F.concat(F.lit(base_url), F.col("name")).alias("url"),
        FM.display_minute("updated").alias("updated_text"),
        F.when(F.col("md5_hash") == "", F.lit("N/A"))
        .otherwise(F.substring("md5_hash", 1, 8)).alias("short_hash"))


def year_layout_paths(objects: DataFrame) -> DataFrame:
    """The year-folder path bulk registration files each object under."""
    return objects.select("name", FM.year_layout_path("name").alias("path"))


MATCHES = ("exact", "filename")


def _match_key(col: str, match: str) -> F.Column:
    """The text an object name or manifest path is matched on.

    ``exact`` compares whole names. ``filename`` compares the site (first
    segment) and the file name (last segment), so ``site/daily/2026/x``
    matches ``site/daily/x``.
    """
    if match not in MATCHES:
        raise ValueError(f"match must be one of {MATCHES}, not {match!r}")
    if match == "exact":
        return F.col(col)
    return F.concat(FM.first_segment(col), F.lit("/"), FM.basename(col))


def _path_keys(paths: DataFrame, match: str) -> DataFrame:
    keys = paths.select(_match_key("path", match).alias("_k"))
    return keys if match == "exact" else keys.distinct()


def flag_tracked(objects: DataFrame, paths: DataFrame, match: str = "exact") -> DataFrame:
    """Add ``is_tracked``: some manifest path equals the object's name (or, with
    ``match="filename"``, shares its site and file name)."""
    tracked = _path_keys(paths, match).withColumn("is_tracked", F.lit(True))
    keyed = objects.withColumn("_ok", _match_key("name", match))
    return (keyed.join(tracked, keyed["_ok"] == tracked["_k"], "left")
            .drop("_ok", "_k").withColumn("is_tracked", F.coalesce("is_tracked", F.lit(False))))


def missing_objects(objects: DataFrame, paths: DataFrame, match: str = "exact") -> DataFrame:
    """Objects whose name is no manifest path (under ``match``)."""
    keys = _path_keys(paths, match)
    keyed = objects.withColumn("_ok", _match_key("name", match))
    return keyed.join(keys, keyed["_ok"] == keys["_k"], "left_anti").drop("_ok")


def reconcile_sets(objects: DataFrame, paths: DataFrame, match: str = "exact") -> DataFrame:
    """Each name of either set, with ``side`` store_only, manifest_only or both.

    With ``match="filename"`` the values compared and returned are
    ``site/file name`` keys.
    """
    names = objects.select(_match_key("name", match).alias("_n")).distinct()
    keys = _path_keys(paths, match).withColumnRenamed("_k", "path")
    joined = names.join(keys, names["_n"] == keys["path"], "full_outer")
    side = (F.when(F.col("_n").isNull(), "manifest_only")
            .when(F.col("path").isNull(), "store_only").otherwise("both"))
    return joined.select(F.coalesce("_n", "path").alias("name"), side.alias("side"))


def sync_status(objects: DataFrame, paths: DataFrame) -> DataFrame:
    """Objects, tracked paths, synced, missing and orphaned counts, sizes and ``sync_pct``.

    One full outer join of the listing (names are unique) with the distinct
    paths, then one aggregate.
    """
    o = objects.select(F.col("name").alias("_n"), "size")
    joined = o.join(paths, o["_n"] == paths["path"], "full_outer").select(
        F.col("_n").isNotNull().alias("has_object"), F.col("path").isNotNull().alias("has_path"), "size")
    row = joined.agg(
        F.count_if("has_object").alias("objects"),
        F.count_if("has_path").alias("tracked"),
        F.count_if(F.col("has_object") & F.col("has_path")).alias("synced"),
        F.count_if(F.col("has_object") & ~F.col("has_path")).alias("missing"),
        F.count_if(~F.col("has_object") & F.col("has_path")).alias("orphaned"),
        F.coalesce(F.sum(F.when(F.col("has_object"), F.col("size"))), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum(F.when(F.col("has_object") & ~F.col("has_path"), F.col("size"))), F.lit(0))
        .cast("long").alias("missing_bytes"))
    return row.withColumn("sync_pct", F.try_divide(F.col("synced") * 100.0, F.col("objects").cast("double")))


def sync_status_by_filename(objects: DataFrame, paths: DataFrame) -> DataFrame:
    """As ``sync_status``, matching on (site, file name), so a year path matches its flat object."""
    pairs = paths.select(FM.first_segment("path").alias("site"), FM.basename("path").alias("file")).distinct()
    o = objects.select(FM.first_segment("name").alias("site"), FM.basename("name").alias("file"), "size")
    matched = o.join(pairs.withColumn("_hit", F.lit(True)), ["site", "file"], "left")
    obj_stats = matched.agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("_hit").isNotNull()).alias("synced"),
        F.count_if(F.col("_hit").isNull()).alias("missing"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("size"))), F.lit(0)).cast("long")
        .alias("missing_bytes"))
    obj_pairs = o.select("site", "file").distinct()
    orphaned = pairs.join(obj_pairs, ["site", "file"], "left_anti").agg(F.count(F.lit(1))).scalar()
    tracked = pairs.agg(F.count(F.lit(1))).scalar()
    row = obj_stats.select("*", tracked.alias("tracked"), orphaned.alias("orphaned"))
    return row.select("objects", "tracked", "synced", "missing", "orphaned", "total_bytes", "missing_bytes",
                      F.try_divide(F.col("synced") * 100.0, F.col("objects").cast("double")).alias("sync_pct"))


def list_missing(objects: DataFrame, paths: DataFrame, limit: int | None = None,
                 match: str = "exact") -> DataFrame:
    """Untracked objects, name descending, numbered; ``None`` lists all, 0 none."""
    missing = missing_objects(objects, paths, match)
    ranked = top_with_position(missing, [F.col("name").desc()], limit)
    return ranked.select("name", "position", FM.basename("name").alias("filename"), "size",
                         FM.readable_size("size", gb_decimals=2).alias("size_human"), "updated")


def latest_objects(objects: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` objects by name descending, with totals over the whole listing."""
    totals = objects.agg(F.struct(F.count(F.lit(1)).alias("files"),
                                  F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))).scalar()
    top = top_with_position(objects, [F.col("name").desc()], limit)
    return top.select("name", "position", "size", "updated", totals["files"].alias("total_files"),
                      totals["bytes"].alias("total_bytes"))


def plan_registration(objects: DataFrame, paths: DataFrame, base_url: str,
                      limit: int | None = None, min_size: int = 1024, match: str = "exact") -> DataFrame:
    """Untracked objects of at least ``min_size`` bytes, name descending, cut to ``limit``.

    ``limit`` of None or 0 means no limit. Each row carries its URL and the
    year path it is registered under.
    """
    candidates = missing_objects(objects.filter(F.col("size") >= min_size), paths, match)
    ranked = top_with_position(candidates, [F.col("name").desc()], limit or None)
    return ranked.select("name", "position", "size",
                         F.concat(F.lit(base_url), F.col("name")).alias("url"),
                         FM.year_layout_path("name").alias("path"))


def requested_name(site: str, requested: str, prefix: str = "daily/") -> F.Column:
    """``<site>/<prefix><requested>`` unless the request already starts with ``prefix``."""
    r = F.col(requested)
    return F.concat(F.col(site), F.lit("/"),
                    F.when(r.startswith(prefix), r).otherwise(F.concat(F.lit(prefix), r)))


def resolve_requested(requests: DataFrame, objects: DataFrame, base_url: str, prefix: str = "daily/") -> DataFrame:
    """Each request (repeats kept) with the object of exactly that name, if any.

    Requests are taken as typed: no trimming or case folding.
    """
    req = requests.select("request_id", requested_name("site", "requested", prefix).alias("name"))
    obj = objects.select(F.col("name").alias("_n"), "size")
    joined = req.join(obj, req["name"] == obj["_n"], "left")
    found = F.col("_n").isNotNull()
    return joined.select("request_id", "name", found.alias("found"), "size",
                         F.when(found, F.concat(F.lit(base_url), F.col("name"))).alias("url"))


def storage_stats(annex_files: DataFrame) -> DataFrame:
    """Total, local and remote file counts and the total size parsed from text."""
    local = F.col("present") & ~F.col("is_symlink")
    row = annex_files.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(local).alias("local_files"),
        F.coalesce(F.sum(FM.size_from_text("size_text")), F.lit(0)).cast("long").alias("total_size"))
    return row.select("total_files", "local_files",
                      (F.col("total_files") - F.col("local_files")).alias("remote_files"),
                      "total_size", FM.readable_size("total_size").alias("total_size_human"))
