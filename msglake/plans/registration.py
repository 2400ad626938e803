"""Jobs that change the manifest or the store: registration and publishing.

Each job reads the input tables of a folder, writes its results (the merged
manifest, the published objects, the run log) to a new run folder under the
session's checkpoint folder or to ``dest``, and reports from what it wrote.
Re-running a job against its own output adds nothing twice.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglake import tables
from msglake.functions.formats import year_layout_path
from msglake.operators import registration as R
from msglake.operators import uploads as U
from msglake.plans import catalog as PC
from msglake.session import run_folder
from msglake.sinks.tables import exists, write_table
from msglake.sources import catalog as S

LOG = logging.getLogger("msglake.registration")


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Tracked paths with the URL the manifest tool knows for each."""
    annex = tables.load(spark, root, "annex_files", "path", "url")
    return S.manifest_with_urls(PC.manifest_paths(spark, root), annex)


def _merge_and_write(manifest: DataFrame, plan: DataFrame, folder: str) -> DataFrame:
    """Merge ``plan`` into the manifest kept in ``folder`` and return it.

    A stored manifest is only added to: its paths keep their rows, so merging
    the same plan again changes nothing.
    """
    merged = R.merge_manifest(manifest, plan.select("path", "url"))
    if exists(manifest.sparkSession, f"{folder}/manifest"):
        stored = manifest.sparkSession.read.parquet(f"{folder}/manifest")
        merged = merged.join(stored.select("path"), "path", "left_anti")
    return write_table(merged, folder, "manifest", mode="append")


def merge_manifest_entries(spark: SparkSession, root: str, dest: str | None = None,
                           base_url: str = PC.DEFAULT_BASE_URL) -> DataFrame:
    """Upsert the bulk-registration plan into the manifest and write the result."""
    plan = PC.plan_registration(spark, root, base_url)
    folder = dest or run_folder(spark, "merge_manifest_entries")
    return _merge_and_write(current_manifest(spark, root), plan, folder)


def register_missing_objects(spark: SparkSession, root: str, dest: str | None = None,
                             base_url: str = PC.DEFAULT_BASE_URL) -> DataFrame:
    """Register every planned untracked object under its year path; one row per planned object."""
    plan = PC.plan_registration(spark, root, base_url)
    folder = dest or run_folder(spark, "register_missing_objects")
    merged = _merge_and_write(current_manifest(spark, root), plan, folder)
    return R.registration_outcome(plan.select("name", "path", "url"), merged).select(
        "name", "path", "url", "ok", "error")


def register_requested_objects(spark: SparkSession, root: str, dest: str | None = None,
                               base_url: str = PC.DEFAULT_BASE_URL) -> DataFrame:
    """Resolve operator requests and register the objects found under their year path.

    A request whose object is not found is reported with ``found`` false and
    no path: that row is the warning.
    """
    resolved = PC.resolve_requested_names(spark, root, base_url)
    planned = resolved.withColumn("path", F.when(F.col("found"), year_layout_path("name")))
    folder = dest or run_folder(spark, "register_requested_objects")
    merged = _merge_and_write(current_manifest(spark, root), planned.filter("found"), folder)
    present = merged.select("path", F.lit(True).alias("_in"))
    out = planned.join(present, "path", "left")
    registered = F.when(F.col("found"), F.coalesce(F.col("_in"), F.lit(False)))
    result = write_table(out.select("request_id", "name", "found", "path", registered.alias("registered")),
                         run_folder(spark, "requests"), "requests")
    missing = result.filter(~F.col("found"))
    count = missing.count()
    if count:
        LOG.warning("%d requested file(s) not found in the store listing; see rows with found = false", count)
    return result


def publish_pending_archives(spark: SparkSession, root: str, dest: str | None = None, dry_run: bool = False,
                             base_url: str = PC.DEFAULT_BASE_URL) -> DataFrame:
    """Compress pending archives, copy them to the store, register them, and log the run.

    Keeps four tables in ``dest``: ``store`` (the published objects, in the
    listing's layout plus content), ``manifest``, ``upload_attempts`` (one
    attempt per file and run) and ``runs`` (a summary per site and run). A later
    run on the same ``dest`` leaves out what is published already, so it takes
    new files and those that failed. With ``dry_run`` nothing is written and
    ``ok`` and ``error`` are null.
    """
    files = tables.load(spark, root, "archive_files", "path", "size", "modified", "is_symlink", "content")
    if dry_run:
        plan = U.plan_uploads(U.pending_archives(files.drop("content")), base_url)
        return plan.select("path", "target", F.lit(None).cast("boolean").alias("ok"),
                           F.lit(None).cast("string").alias("error"))
    folder = dest or run_folder(spark, "publish_pending_archives")
    target = U.upload_target(F.col("site"), F.col("path"), F.col("needs_compression"))
    pending, first_attempt = U.pending_files(files).withColumn("target", target), 0
    if exists(spark, f"{folder}/upload_attempts"):
        earlier = spark.read.parquet(f"{folder}/upload_attempts")
        done = earlier.filter("ok").select(F.concat_ws("/daily/", "site", "name").alias("target")).distinct()
        pending = pending.join(done, "target", "left_anti")
        first_attempt = earlier.agg(F.coalesce(F.max("attempt_id") + 1, F.lit(0))).first()[0]
    run = run_folder(spark, "publishing")
    prepared = write_table(R.prepare_uploads(pending).withColumn("updated", F.current_timestamp()), run, "prepared")
    store = prepared.filter("ok").select(F.col("target").alias("name"), "size", "updated", "md5_hash", "content")
    write_table(store, folder, "store", mode="append")
    plan = prepared.filter("ok").select(F.col("target").alias("path"),
                                        F.concat(F.lit(base_url), F.col("target")).alias("url"))
    merged = _merge_and_write(current_manifest(spark, root), plan, folder)
    registered = merged.select(F.col("path").alias("target"), F.lit(True).alias("_in"))
    outcome = prepared.drop("content").join(registered, "target", "left").select(
        "path", "target", F.substring_index("path", "/", 1).alias("site"),
        (F.col("ok") & F.coalesce(F.col("_in"), F.lit(False))).alias("ok"),
        F.when(~F.col("ok"), F.col("error"))
        .when(F.col("_in").isNull(), F.lit("registration failed: target not in the manifest")).alias("error"),
        "updated")
    outcome = write_table(outcome, run, "outcome")
    # One run per site: the start time in milliseconds, then the site's place among this run's sites.
    sites = outcome.select("site").distinct().withColumn("place", F.row_number().over(Window.orderBy("site")))
    run_id = F.lit(int(time.time() * 1000)) * 1_000_000 + F.col("place")
    attempts = outcome.join(sites, "site").select(
        (F.monotonically_increasing_id() + first_attempt).alias("attempt_id"), run_id.alias("run_id"), "site",
        F.substring_index("target", "/", -1).alias("name"), F.col("updated").alias("started_at"), "ok", "error")
    attempts = write_table(attempts, run, "attempts")
    write_table(attempts, folder, "upload_attempts", mode="append")
    write_table(U.run_summary(attempts), folder, "runs", mode="append")
    return outcome.select("path", "target", "ok", "error")


def repair_manifest(spark: SparkSession, root: str, dest: str | None = None,
                    base_url: str = PC.DEFAULT_BASE_URL) -> DataFrame:
    """Track each store object once, under its own name, and set entries without an object aside.

    Each run adds its rows to ``repairs`` in ``dest`` under the next ``number``: the
    repaired manifest (states ``kept`` and ``added``) and what was taken out
    (``replaced``, ``orphaned``). A later run there repairs the latest manifest; one
    that has nothing to change writes nothing.
    """
    folder, number = dest or run_folder(spark, "repair_manifest"), 0
    manifest = PC.manifest_paths(spark, root)
    if exists(spark, f"{folder}/repairs/_SUCCESS"):
        repairs = spark.read.parquet(f"{folder}/repairs")
        number = repairs.agg(F.max("number")).first()[0] + 1
        manifest = repairs.where((F.col("number") == number - 1) & F.col("state").isin("kept", "added"))
    repaired = R.repair_manifest(PC.store_listing(spark, root), manifest, base_url).withColumn("number", F.lit(number))
    if not number or not repaired.where("state <> 'kept'").isEmpty():
        repaired = write_table(repaired, folder, "repairs", mode="append").where(F.col("number") == number)
    return repaired.select("path", "state")


# --- The same result in SQL --------------------------------------------------

REPAIR_MANIFEST_SQL = f"""
WITH listing AS ({PC.STORE_LISTING_SQL}), paths AS ({PC.MANIFEST_PATHS_SQL}),
objects AS (SELECT name, size, split_part(name, '/', 1) AS site, regexp_extract(name, '[^/]*$') AS file FROM listing),
old AS (SELECT path, split_part(path, '/', 1) AS site, regexp_extract(path, '[^/]*$') AS file FROM paths),
repaired AS (SELECT name AS path FROM objects
             WHERE size >= 1024 OR (site, file) IN (SELECT (site, file) FROM old))
SELECT path, CASE WHEN path IN (SELECT path FROM repaired) THEN 'kept'
                  WHEN (site, file) IN (SELECT (site, file) FROM objects) THEN 'replaced' ELSE 'orphaned' END AS state
FROM old
UNION ALL SELECT path, 'added' FROM repaired WHERE path NOT IN (SELECT path FROM paths)"""
