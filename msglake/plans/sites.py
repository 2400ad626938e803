"""Jobs over the sites' own feeds: archives checked and merged, the channel network, propagation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake import tables
from msglake.functions.messages import ARCHIVE_HEADER
from msglake.operators import coverage as V
from msglake.operators import network as N
from msglake.operators import routes as T
from msglake.operators import sites as S
from msglake.operators.messages import clean_messages
from msglake.plans.archives import archive_folder
from msglake.session import checkpoint_root, run_folder
from msglake.sinks import archives as SK
from msglake.sinks.tables import exists, write_table


def site_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each site's collector received: record number, site, receive time and payload."""
    return tables.load(spark, root, "site_feed", "seq", "site", "received_at", "payload")


def archive_vs_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per site and archive file's hour or day: messages archived as heard, displaced, lost or added."""
    files, settings = archive_folder(spark, root), tables.load(spark, root, "site_settings")
    places = S.placements(S.first_arrivals(site_feed(spark, root)), S.archived_messages(files), settings)
    return S.compare_archives(places, S.linked_buckets(files, settings))


def backfill_lost_messages(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write what each site received but never archived into one new archive per hour or day, and report those.

    Existing files stay as they are. ``dest`` keeps the new files, in parts;
    a later run with the same ``dest`` counts them as archived and writes only
    what has been lost since.
    """
    files = archive_folder(spark, root).select("path", "is_symlink", "content")
    settings, folder = tables.load(spark, root, "site_settings"), dest or run_folder(spark, "backfill_lost_messages")
    if exists(spark, f"{folder}/archive_parts"):
        # Frames do not cross parts, so each part reads as a file of its own.
        content = F.when(F.col("part") == 0, F.col("content")).otherwise(F.concat(F.lit(ARCHIVE_HEADER), "content"))
        files = files.union(spark.read.parquet(f"{folder}/archive_parts").select("path", F.lit(False), content))
    arrivals = S.first_arrivals(site_feed(spark, root))
    places = S.placements(arrivals, S.archived_messages(files), settings)
    lost = S.lost_messages(arrivals, places, S.linked_buckets(files, settings), settings)
    run = uuid.uuid4().hex
    parts = SK.frame_archives(S.name_new_archives(lost, files)).withColumn("run", F.lit(run))
    written = SK.file_totals(write_table(parts, folder, "archive_parts", "append").where(F.col("run") == run))
    named = S.with_bucket(S.with_site_time(written.withColumnRenamed("file", "path")), settings, "opened")
    return named.select("site", "bucket_start", "path", "messages", "file_bytes")


def merge_site_archives(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """One archive per day over all sites' archives and feeds, each message once, in its earliest day's file.

    Writes the files in parts to ``dest`` and reports each day's sites,
    distinct messages, and messages and bytes of its file.
    """
    heard = clean_messages(site_feed(spark, root)).select("site", F.to_date("received_at").alias("day"), "msg")
    stored = S.archived_messages(archive_folder(spark, root)).select("site", F.to_date("opened").alias("day"), "msg")
    checkpoint_root(spark)
    messages = heard.union(stored).distinct().checkpoint()
    days, once = S.merged_days(messages)
    parts = write_table(SK.frame_archives(once), dest or run_folder(spark, "merge_site_archives"), "archive_parts")
    day = F.to_date(F.regexp_extract("file", r"-([0-9]{8})", 1), "yyyyMMdd")
    files = SK.file_totals(parts).select(day.alias("day"), "messages", "file_bytes")
    return days.join(files, "day", "left").select(
        "day", "sites", "heard", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "file_bytes")])


def channel_graph(spark: SparkSession, root: str) -> DataFrame:
    """Both directions of every announced payment channel, with end nodes and latest fee policy."""
    return N.channel_graph(site_feed(spark, root))


def node_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every node heard of: latest alias and colour, channels and peers."""
    return N.node_directory(site_feed(spark, root))


def site_propagation_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many messages each site heard, how often first, and how far behind the first site it was."""
    return S.propagation_lag(site_feed(spark, root))


def rank_sites_by_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Sites in the order in which each adds the most messages that those before it did not hear."""
    sets = V.listener_sets(site_feed(spark, root))
    return V.rank_by_coverage(write_table(sets, run_folder(spark, "rank_sites_by_coverage"), "listener_sets"))


def channel_policy_history(spark: SparkSession, root: str) -> DataFrame:
    """How each payment channel's fees and availability changed over time."""
    return N.policy_history(site_feed(spark, root))


def cheapest_routes(spark: SparkSession, root: str, amount: int = 100_000_000) -> DataFrame:
    """The cheapest payment route from every node to its network's best-connected node, which receives ``amount``."""
    feed, folder = site_feed(spark, root), run_folder(spark, "cheapest_routes")
    edges = write_table(N.channel_graph(feed).where("enabled"), folder, "edges")
    return T.cheapest_routes(edges, T.best_connected(N.announced_channels(feed)), amount, folder)
