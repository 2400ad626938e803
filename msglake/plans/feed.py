"""Jobs over the raw feed of a deployment folder.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected to the driver. The feed is read once per
job with only the columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake import tables
from msglake.operators import archive as A
from msglake.operators import dedup as D
from msglake.operators import messages as P
from msglake.operators import metrics as MT

FEED_COLUMNS = ("seq", "shard", "received_at", "payload")


def raw_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed: record number, shard, receive time and payload."""
    return tables.load(spark, root, "gossip_feed", *FEED_COLUMNS)


def unique_messages(spark: SparkSession, root: str) -> DataFrame:
    """The feed admitted, filtered, unwrapped and reduced to first arrivals."""
    return D.dedup_first_seen(P.clean_messages(raw_feed(spark, root)))


def admitted_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records with payloads of two bytes or more."""
    return P.admit_messages(raw_feed(spark, root))


def filtered_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that start with a message type or an envelope tag."""
    return P.filter_messages(raw_feed(spark, root))


def unwrapped_feed(spark: SparkSession, root: str) -> DataFrame:
    """The filtered feed with one valid envelope removed, its message type and flag."""
    return P.clean_messages(raw_feed(spark, root))


def first_seen_messages(spark: SparkSession, root: str) -> DataFrame:
    """The first arrival of each distinct message, with its number of copies."""
    return unique_messages(spark, root)


def hourly_archive_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many unique messages and bytes go into each hourly archive file."""
    return A.archive_stats(unique_messages(spark, root), "hourly")


def daily_archive_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many unique messages and bytes go into each daily archive file."""
    return A.archive_stats(unique_messages(spark, root), "daily")


def hourly_archive_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The hourly bucket and archive file name of each unique message."""
    return A.assign_archive(unique_messages(spark, root), "hourly").select(
        "seq", "received_at", "msg_type", "bucket_start", "bucket_end", "archive_name")


def running_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Message count and file size of the open hourly file after each message."""
    bucketed = A.assign_archive(unique_messages(spark, root), "hourly")
    return A.running_archive_totals(bucketed).select(
        "archive_name", "seq", "received_at", "file_messages", "file_bytes")


def open_archive_at_feed_end(spark: SparkSession, root: str) -> DataFrame:
    """The open hourly file as of the newest record in the feed."""
    unique = unique_messages(spark, root)
    as_of = raw_feed(spark, root).agg(F.max("received_at")).scalar()
    return A.open_archive_status(unique, "hourly", as_of)


def message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids of unique messages in arrival order; the numbered rows carry no message bytes."""
    unique = unique_messages(spark, root).select("seq", "received_at", "msg_type")
    return D.assign_message_ids(unique).select("id", "seq", "received_at", "msg_type")


def feed_ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Incoming, invalid and published records, bytes received and the last receive time."""
    return MT.ingest_counters(raw_feed(spark, root))


def feed_dedup_counters(spark: SparkSession, root: str) -> DataFrame:
    """Incoming, invalid, unwrapped, unique and duplicate counts of the admitted feed."""
    return MT.dedup_counters(P.admit_messages(raw_feed(spark, root)))


def feed_history_size(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct messages the feed holds."""
    return D.history_size(unique_messages(spark, root))


def new_messages_last_day(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the feed's last UTC day that no earlier day delivered.

    The earlier days form the history (as digests); the last day is the
    batch probed against it.
    """
    raw = raw_feed(spark, root)
    last_day = raw.agg(F.date_trunc("day", F.max("received_at"))).scalar()
    history = D.with_digest(D.dedup_first_seen(P.clean_messages(raw.filter(F.col("received_at") < last_day))))
    batch = P.clean_messages(raw.filter(F.col("received_at") >= last_day))
    return D.dedup_against_history(batch, history).select(
        "seq", "received_at", "msg", "msg_type", "unwrapped", "shard", "copies", "digest")


def duplicate_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and message type: records, distinct messages and the share of duplicates."""
    return D.duplicate_rates(P.clean_messages(raw_feed(spark, root)))


# --- The same results in SQL -------------------------------------------------
#
# The envelope is decoded on the hex text of the payload: a ten-byte varint
# at most, the length summed from 7-bit groups, the inner message checked.

CLEAN_MESSAGES_SQL = r"""
WITH r AS (SELECT seq, shard, received_at, hex(payload) AS h, octet_length(payload) AS n FROM gossip_feed),
f AS (SELECT * FROM r WHERE n >= 2 AND (substr(h, 1, 4) IN ('0100', '0101', '0102') OR substr(h, 1, 2) = '0A')),
v AS (SELECT *, regexp_extract(substr(h, 1, 22), '^0A((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])', 1) AS vh FROM f),
l AS (SELECT *, length(vh) // 2 AS nb,
             coalesce(list_sum([(('0x' || substr(vh, 2 * i + 1, 2))::BIGINT & 127) * pow(128, i)
                                for i in range(length(vh) // 2)]), 0) AS len FROM v),
u AS (SELECT *, nb > 0 AND len >= 2 AND nb + 1 + len <= n
                AND substr(h, 2 * nb + 3, 4) IN ('0100', '0101', '0102') AS unwrapped FROM l)
SELECT seq, shard, received_at, unwrapped,
       CASE WHEN unwrapped THEN substr(h, 2 * nb + 3, CAST(2 * len AS BIGINT)) ELSE h END AS mh
FROM u"""

_FIRST_SEEN = """
first AS (
  SELECT *, count(*) OVER (PARTITION BY mh) AS copies,
         row_number() OVER (PARTITION BY mh ORDER BY received_at, seq) AS rn
  FROM clean),
uniq AS (SELECT * FROM first WHERE rn = 1)"""

_WIDTH = ("CASE WHEN length(mh) // 2 <= 252 THEN 1 WHEN length(mh) // 2 <= 65535 THEN 3 "
          "WHEN length(mh) // 2 <= 4294967295 THEN 5 ELSE 9 END")

_TYPE = ("CASE substr(mh, 1, 4) WHEN '0100' THEN 'channel_announcement' WHEN '0101' THEN 'node_announcement' "
         "WHEN '0102' THEN 'channel_update' ELSE 'opaque' END")


def _archive_stats_sql(unit: str) -> str:
    return (f"WITH clean AS ({CLEAN_MESSAGES_SQL}),{_FIRST_SEEN},\n"
            f"b AS (SELECT *, date_trunc('{unit}', received_at AT TIME ZONE 'UTC') AS bucket_start FROM uniq)\n"
            "SELECT strftime(bucket_start, 'gossip-%Y%m%d%H%M.gsp') AS archive_name, bucket_start,\n"
            "       count(*) AS messages, CAST(sum(length(mh) // 2) AS BIGINT) AS payload_bytes,\n"
            f"       CAST(4 + sum({_WIDTH} + length(mh) // 2) AS BIGINT) AS file_bytes\n"
            "FROM b GROUP BY bucket_start")


HOURLY_ARCHIVE_STATS_SQL = _archive_stats_sql("hour")
DAILY_ARCHIVE_STATS_SQL = _archive_stats_sql("day")

FIRST_SEEN_MESSAGES_SQL = (f"WITH clean AS ({CLEAN_MESSAGES_SQL}),{_FIRST_SEEN}\n"
                           f"SELECT seq, received_at, unhex(mh) AS msg, {_TYPE} AS msg_type, unwrapped, shard, copies\n"
                           "FROM uniq")

UNWRAPPED_FEED_SQL = (f"WITH clean AS ({CLEAN_MESSAGES_SQL})\n"
                      f"SELECT seq, received_at, unhex(mh) AS msg, {_TYPE} AS msg_type, unwrapped, shard FROM clean")

FEED_INGEST_COUNTERS_SQL = """
SELECT count(*) AS incoming, count(*) FILTER (WHERE octet_length(payload) < 2) AS invalid,
       count(*) FILTER (WHERE octet_length(payload) >= 2) AS published,
       CAST(coalesce(sum(octet_length(payload)) FILTER (WHERE octet_length(payload) >= 2), 0) AS BIGINT)
         AS bytes_received,
       max(received_at) AS last_message_time
FROM gossip_feed"""

FEED_DEDUP_COUNTERS_SQL = (
    f"WITH clean AS ({CLEAN_MESSAGES_SQL}),\n"
    "adm AS (SELECT * FROM gossip_feed WHERE octet_length(payload) >= 2),\n"
    "t AS (SELECT (SELECT count(*) FROM adm) AS incoming,\n"
    "             (SELECT count(*) FROM adm) - (SELECT count(*) FROM clean) AS invalid,\n"
    "             (SELECT count(*) FROM clean WHERE unwrapped) AS protobuf_stripped,\n"
    "             (SELECT count(DISTINCT mh) FROM clean) AS \"unique\",\n"
    "             (SELECT max(received_at) FROM adm) AS last_message_time)\n"
    "SELECT incoming, invalid, protobuf_stripped, \"unique\", \"unique\" AS outgoing,\n"
    "       incoming - invalid - \"unique\" AS duplicates, last_message_time FROM t")

FEED_HISTORY_SIZE_SQL = (f"WITH clean AS ({CLEAN_MESSAGES_SQL})\n"
                         "SELECT count(DISTINCT mh) AS messages FROM clean")

DUPLICATE_RATE_BY_TYPE_SQL = (
    f"WITH clean AS ({CLEAN_MESSAGES_SQL})\n"
    f"SELECT date_trunc('day', received_at AT TIME ZONE 'UTC') AS day, {_TYPE} AS msg_type,\n"
    "       count(*) AS records, count(DISTINCT mh) AS \"unique\",\n"
    "       count(*) - count(DISTINCT mh) AS duplicates,\n"
    "       (count(*) - count(DISTINCT mh)) / CAST(count(*) AS DOUBLE) AS duplicate_share\n"
    "FROM clean GROUP BY 1, 2")
