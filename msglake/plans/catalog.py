"""Catalog jobs: the store listing, the manifest, and their reconciliation.

Each job takes a session and the folder of input tables. The ``*_SQL``
constants state the same results in plain SQL over the input tables (as
views named after them); the tests check the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake import tables
from msglake.operators import catalog as C
from msglake.sources import catalog as S

# Public URL prefix of the archive bucket; object names are appended to it.
DEFAULT_BASE_URL = "https://objects.invalid/gossip-archive/"


def store_listing(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The archive objects of every site's daily folder, with defaults for missing metadata."""
    return S.list_store_objects(tables.load(spark, root, "store_objects", "name", "size", "updated", "md5_hash"), as_of)


def manifest_paths(spark: SparkSession, root: str) -> DataFrame:
    """The distinct paths the manifest tracks."""
    return S.parse_manifest_lines(tables.load(spark, root, "manifest_lines", "value"))


def list_store_objects(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The archive objects of every site's daily folder in the store, with defaults for missing metadata.

    A missing time becomes ``as_of``, by default the newest time in the listing.
    """
    return store_listing(spark, root, as_of)


def parse_manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    """The manifest tool's raw output turned into the set of tracked paths."""
    return manifest_paths(spark, root)


def describe_objects(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Listed objects with file name, readable size, public URL, display time and short hash."""
    return C.describe_objects(store_listing(spark, root), base_url)


def year_layout_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each listed object with the year-folder path bulk registration files it under."""
    return C.year_layout_paths(store_listing(spark, root))


def flag_tracked_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each listed object marked tracked when a manifest path equals its name."""
    return C.flag_tracked(store_listing(spark, root).select("name", "size"), manifest_paths(spark, root))


def reconcile_store_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Store names and manifest paths as sets: store only, manifest only, or both."""
    return C.reconcile_sets(store_listing(spark, root), manifest_paths(spark, root))


def store_sync_status(spark: SparkSession, root: str) -> DataFrame:
    """One row: objects, tracked, synced, missing and orphaned counts, sizes and the sync percentage."""
    return C.sync_status(store_listing(spark, root), manifest_paths(spark, root))


def sync_status_by_filename(spark: SparkSession, root: str) -> DataFrame:
    """The sync status with objects and paths matched by site and file name."""
    return C.sync_status_by_filename(store_listing(spark, root), manifest_paths(spark, root))


def list_missing_objects(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Store objects the manifest does not track, newest name first, numbered."""
    return C.list_missing(store_listing(spark, root), manifest_paths(spark, root), limit)


def latest_store_objects(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The first objects by name descending, with totals over the whole listing."""
    return C.latest_objects(store_listing(spark, root), limit)


def store_files_view(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every listed object with display columns and whether the manifest tracks it."""
    flagged = C.flag_tracked(store_listing(spark, root), manifest_paths(spark, root))
    described = C.describe_objects(flagged, base_url, "size", "is_tracked")
    return described.select("name", "filename", "size", "size_human", "url", "updated_text", "short_hash",
                            "is_tracked")


def plan_registration(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL,
                      limit: int | None = None) -> DataFrame:
    """Untracked objects of at least 1,024 bytes, newest name first, with their year path and URL."""
    return C.plan_registration(store_listing(spark, root), manifest_paths(spark, root), base_url, limit)


def resolve_requested_names(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Operator-requested file names looked up in the listing, with the folder prefix added where missing."""
    requests = tables.load(spark, root, "register_requests", "request_id", "site", "requested")
    return C.resolve_requested(requests, store_listing(spark, root), base_url)


def annex_storage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total, local and remote file counts of the manifest and their total size parsed from text."""
    return C.storage_stats(tables.load(spark, root, "annex_files", "size_text", "present", "is_symlink"))


# --- The same results in SQL -------------------------------------------------

# The listing: objects directly in a site's daily/ folder, with defaults.
STORE_LISTING_SQL = """
SELECT name,
       CAST(coalesce(size, 0) AS BIGINT) AS size,
       coalesce(updated, (SELECT max(updated) FROM store_objects)) AS updated,
       coalesce(md5_hash, '') AS md5_hash
FROM store_objects
WHERE split_part(name, '/', 2) = 'daily' AND NOT ends_with(name, '/')
"""

# Distinct manifest paths: strip, split at the first white-space run, keep part two.
MANIFEST_PATHS_SQL = r"""
SELECT DISTINCT regexp_extract(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^\S+\s+(.+)$', 1) AS path
FROM manifest_lines
WHERE regexp_extract(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^\S+\s+(.+)$', 1) <> ''
"""

_WITH = f"WITH listing AS ({STORE_LISTING_SQL}), paths AS ({MANIFEST_PATHS_SQL})\n"

# Readable size in DuckDB: half-even rounding of the exact quotient.
_SIZE_HUMAN_2 = """CASE WHEN size < 1024 THEN CAST(size AS VARCHAR) || ' B'
     WHEN size < 1048576 THEN printf('%.1f KB', round_even(size / 1024.0, 1))
     WHEN size < 1073741824 THEN printf('%.1f MB', round_even(size / 1048576.0, 1))
     ELSE printf('%.2f GB', round_even(size / 1073741824.0, 2)) END"""

LIST_STORE_OBJECTS_SQL = _WITH + "SELECT * FROM listing"

PARSE_MANIFEST_LINES_SQL = _WITH + "SELECT path FROM paths"

DESCRIBE_OBJECTS_SQL = _WITH + f"""
SELECT name, regexp_extract(name, '[^/]*$') AS filename, {_SIZE_HUMAN_2} AS size_human,
       '{DEFAULT_BASE_URL}' || name AS url, strftime(updated AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS updated_text,
       CASE WHEN md5_hash = '' THEN 'N/A' ELSE substr(md5_hash, 1, 8) END AS short_hash
FROM listing"""

YEAR_LAYOUT_PATHS_SQL = _WITH + r"""
SELECT name,
       CASE WHEN regexp_matches(regexp_extract(name, '[^/]*$'), 'gossip-[0-9]{4}')
            THEN regexp_replace(name, '[^/]*$', '')
                 || regexp_extract(regexp_extract(name, '[^/]*$'), 'gossip-([0-9]{4})', 1)
                 || '/' || regexp_extract(name, '[^/]*$')
            ELSE name END AS path
FROM listing"""

FLAG_TRACKED_OBJECTS_SQL = _WITH + """
SELECT name, size, name IN (SELECT path FROM paths) AS is_tracked FROM listing"""

RECONCILE_STORE_MANIFEST_SQL = _WITH + """
SELECT coalesce(l.name, p.path) AS name,
       CASE WHEN l.name IS NULL THEN 'manifest_only' WHEN p.path IS NULL THEN 'store_only' ELSE 'both' END AS side
FROM listing l FULL OUTER JOIN paths p ON l.name = p.path"""

STORE_SYNC_STATUS_SQL = _WITH + """
SELECT (SELECT count(*) FROM listing) AS objects,
       (SELECT count(*) FROM paths) AS tracked,
       (SELECT count(*) FROM listing WHERE name IN (SELECT path FROM paths)) AS synced,
       (SELECT count(*) FROM listing WHERE name NOT IN (SELECT path FROM paths)) AS missing,
       (SELECT count(*) FROM paths WHERE path NOT IN (SELECT name FROM listing)) AS orphaned,
       (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM listing) AS total_bytes,
       (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM listing WHERE name NOT IN (SELECT path FROM paths))
         AS missing_bytes,
       (SELECT CASE WHEN count(*) = 0 THEN NULL
                    ELSE 100.0 * count(*) FILTER (WHERE name IN (SELECT path FROM paths)) / count(*) END
        FROM listing) AS sync_pct"""

SYNC_STATUS_BY_FILENAME_SQL = _WITH + """,
o AS (SELECT split_part(name, '/', 1) AS site, regexp_extract(name, '[^/]*$') AS file, size FROM listing),
p AS (SELECT DISTINCT split_part(path, '/', 1) AS site, regexp_extract(path, '[^/]*$') AS file FROM paths),
m AS (SELECT o.*, EXISTS (SELECT 1 FROM p WHERE p.site = o.site AND p.file = o.file) AS hit FROM o)
SELECT (SELECT count(*) FROM m) AS objects,
       (SELECT count(*) FROM p) AS tracked,
       (SELECT count(*) FROM m WHERE hit) AS synced,
       (SELECT count(*) FROM m WHERE NOT hit) AS missing,
       (SELECT count(*) FROM p WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.site = p.site AND o.file = p.file))
         AS orphaned,
       (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM m) AS total_bytes,
       (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM m WHERE NOT hit) AS missing_bytes,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE hit) / count(*) END FROM m)
         AS sync_pct"""

LIST_MISSING_OBJECTS_SQL = _WITH + f"""
SELECT name, row_number() OVER (ORDER BY name DESC) AS position, regexp_extract(name, '[^/]*$') AS filename,
       size, {_SIZE_HUMAN_2} AS size_human, updated
FROM listing WHERE name NOT IN (SELECT path FROM paths)"""

LATEST_STORE_OBJECTS_SQL = _WITH + """
SELECT * FROM (
  SELECT name, row_number() OVER (ORDER BY name DESC) AS position, size, updated,
         count(*) OVER () AS total_files, CAST(sum(size) OVER () AS BIGINT) AS total_bytes
  FROM listing) WHERE position <= 50"""

STORE_FILES_VIEW_SQL = _WITH + f"""
SELECT name, regexp_extract(name, '[^/]*$') AS filename, size, {_SIZE_HUMAN_2} AS size_human,
       '{DEFAULT_BASE_URL}' || name AS url, strftime(updated AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS updated_text,
       CASE WHEN md5_hash = '' THEN 'N/A' ELSE substr(md5_hash, 1, 8) END AS short_hash,
       name IN (SELECT path FROM paths) AS is_tracked
FROM listing"""

PLAN_REGISTRATION_SQL = _WITH + f"""
SELECT name, row_number() OVER (ORDER BY name DESC) AS position, size, '{DEFAULT_BASE_URL}' || name AS url,
       CASE WHEN regexp_matches(regexp_extract(name, '[^/]*$'), 'gossip-[0-9]{{4}}')
            THEN regexp_replace(name, '[^/]*$', '')
                 || regexp_extract(regexp_extract(name, '[^/]*$'), 'gossip-([0-9]{{4}})', 1)
                 || '/' || regexp_extract(name, '[^/]*$')
            ELSE name END AS path
FROM listing WHERE size >= 1024 AND name NOT IN (SELECT path FROM paths)"""

RESOLVE_REQUESTED_NAMES_SQL = _WITH + f""",
r AS (SELECT request_id,
             site || '/' || CASE WHEN starts_with(requested, 'daily/') THEN requested
                                 ELSE 'daily/' || requested END AS name
      FROM register_requests)
SELECT r.request_id, r.name, l.name IS NOT NULL AS found, l.size,
       CASE WHEN l.name IS NOT NULL THEN '{DEFAULT_BASE_URL}' || r.name END AS url
FROM r LEFT JOIN listing l ON l.name = r.name"""

ANNEX_STORAGE_STATS_SQL = r"""
WITH parsed AS (
  SELECT present AND NOT is_symlink AS local,
         string_split_regex(regexp_replace(size_text, '^\s+|\s+$', '', 'g'), '\s+') AS parts
  FROM annex_files),
sized AS (
  SELECT local,
         CASE WHEN parts IS NULL OR len(parts) <> 2 OR TRY_CAST(parts[1] AS DOUBLE) IS NULL
                   OR isnan(TRY_CAST(parts[1] AS DOUBLE)) THEN 0
              ELSE CAST(trunc(TRY_CAST(parts[1] AS DOUBLE) *
                   CASE upper(parts[2]) WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576
                        WHEN 'GB' THEN 1073741824 WHEN 'TB' THEN 1099511627776 ELSE 1 END) AS BIGINT) END AS bytes
  FROM parsed),
t AS (SELECT count(*) AS total_files, count(*) FILTER (WHERE local) AS local_files,
             CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_size FROM sized)
SELECT total_files, local_files, total_files - local_files AS remote_files, total_size,
       CASE WHEN total_size < 1024 THEN CAST(total_size AS VARCHAR) || ' B'
            WHEN total_size < 1048576 THEN printf('%.1f KB', round_even(total_size / 1024.0, 1))
            WHEN total_size < 1073741824 THEN printf('%.1f MB', round_even(total_size / 1048576.0, 1))
            ELSE printf('%.1f GB', round_even(total_size / 1073741824.0, 1)) END AS total_size_human
FROM t"""
