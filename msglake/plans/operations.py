"""Operations jobs: publishing bookkeeping, counters and service states.

Each job takes a session and the folder of input tables. The ``*_SQL``
constants state the same results in plain SQL over the input tables; the
tests check the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake import tables
from msglake.operators import metrics as MT
from msglake.operators import services as SV
from msglake.operators import uploads as U
from msglake.plans.catalog import DEFAULT_BASE_URL

DEFAULT_HANDLER = "dedup"


def archive_listing(spark: SparkSession, root: str) -> DataFrame:
    """The files table of the archive folders without content."""
    return tables.load(spark, root, "archive_files", "path", "size", "modified", "is_symlink")


def pending_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Sealed archive files waiting to be published: plain ones first, then compressed, by path."""
    return U.pending_archives(archive_listing(spark, root))


def plan_uploads(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The store target, URL and action of each pending file; nothing is written."""
    return U.plan_uploads(pending_uploads(spark, root), base_url)


def upload_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The publish log: one row per file per publish run."""
    return tables.load(spark, root, "upload_attempts", "attempt_id", "run_id", "site", "name", "started_at",
                       "ok", "error")


def upload_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per publish run: pending, succeeded and failed files, the failed names and the status."""
    return U.run_summary(upload_attempts(spark, root))


def failed_uploads_to_retry(spark: SparkSession, root: str) -> DataFrame:
    """Files whose latest publish attempt failed, with attempt count and last error."""
    return U.failed_to_retry(upload_attempts(spark, root))


def metric_events(spark: SparkSession, root: str) -> DataFrame:
    """The counter event log."""
    return tables.load(spark, root, "metric_events", "seq", "ts", "site", "key", "op", "num", "text")


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every counter per site, folded from the counter log."""
    return MT.fold_metrics(metric_events(spark, root))


def stage_metrics(spark: SparkSession, root: str, handler: str = DEFAULT_HANDLER) -> DataFrame:
    """The current counters of one stage (``handler``) per site."""
    return MT.fold_metrics(metric_events(spark, root), prefix=f"{handler}.")


def hourly_metric_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each counter's value per site at the end of every UTC hour in which it changed."""
    return MT.hourly_metric_snapshots(metric_events(spark, root))


def service_events(spark: SparkSession, root: str) -> DataFrame:
    """The service status log."""
    return tables.load(spark, root, "service_events", "seq", "ts", "site", "service", "kind", "status", "error")


def service_states(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of each registered service per site, with message counts and times."""
    return SV.service_states(service_events(spark, root))


def service_error_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The periods each registered service spent in error, per site."""
    return SV.error_episodes(service_events(spark, root))


# --- The same results in SQL -------------------------------------------------

PENDING_UPLOADS_SQL = r"""
WITH p AS (
  SELECT path, split_part(path, '/', 1) AS site, size,
         regexp_matches(regexp_extract(path, '[^/]*$'), '^gossip-.*\.gsp$') AS needs_compression
  FROM archive_files
  WHERE NOT is_symlink AND regexp_matches(path, '^[^/]+/annex/daily/[^/]+$')
    AND (regexp_matches(regexp_extract(path, '[^/]*$'), '^gossip-.*\.gsp$')
         OR regexp_matches(regexp_extract(path, '[^/]*$'), '^gossip-.*\.gsp\.bz2$')))
SELECT path, site, size, needs_compression,
       row_number() OVER (ORDER BY needs_compression DESC, path) AS position
FROM p"""

PLAN_UPLOADS_SQL = f"""
WITH p AS ({PENDING_UPLOADS_SQL}),
t AS (SELECT path, needs_compression,
             site || '/daily/' || regexp_extract(path, '[^/]*$') || CASE WHEN needs_compression THEN '.bz2' ELSE '' END
               AS target
      FROM p)
SELECT path, target, '{DEFAULT_BASE_URL}' || target AS url,
       CASE WHEN needs_compression THEN 'compress_and_upload' ELSE 'upload' END AS action
FROM t"""

UPLOAD_RUN_SUMMARY_SQL = """
SELECT run_id, min(site) AS site, min(started_at) AS started_at, count(*) AS pending,
       count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(list_sort(list(name) FILTER (WHERE NOT ok)), []) AS failed_names,
       CASE WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN 'error' ELSE 'ok' END AS status
FROM upload_attempts GROUP BY run_id"""

FAILED_UPLOADS_TO_RETRY_SQL = r"""
WITH a AS (SELECT *, regexp_replace(name, '\.bz2$', '') AS file FROM upload_attempts),
r AS (SELECT *, row_number() OVER (PARTITION BY site, file ORDER BY started_at DESC, attempt_id DESC) AS rn,
             count(*) OVER (PARTITION BY site, file) AS attempts
      FROM a)
SELECT site, file, attempts, error AS last_error, started_at AS last_attempt_at
FROM r WHERE rn = 1 AND NOT ok"""

# Fold of the counter log: the last set or reset, plus the increments after it.
_FOLD = """
  a AS (SELECT site, key, max(seq) FILTER (WHERE op IN ('set', 'reset')) AS aseq FROM ev GROUP BY site, key),
  f AS (SELECT a.site, a.key, a.aseq, x.op, x.num AS a_num, x.text AS a_text,
               (SELECT sum(coalesce(i.num, 1.0)) FROM ev i
                WHERE i.site = a.site AND i.key = a.key AND i.op = 'increment'
                  AND (a.aseq IS NULL OR i.seq > a.aseq)) AS inc
        FROM a LEFT JOIN ev x ON x.seq = a.aseq)
SELECT site, key,
       CASE WHEN op = 'set' AND a_num IS NULL THEN NULL
            ELSE CAST(CASE WHEN op = 'set' THEN a_num ELSE 0.0 END + coalesce(inc, 0.0) AS DOUBLE) END AS num,
       CASE WHEN op = 'set' AND a_num IS NULL THEN a_text END AS text
FROM f"""

CURRENT_METRICS_SQL = "WITH ev AS (SELECT DISTINCT * FROM metric_events),\n" + _FOLD

STAGE_METRICS_SQL = ("WITH ev AS (SELECT DISTINCT * FROM metric_events WHERE starts_with(key, '"
                     + DEFAULT_HANDLER + ".')),\n" + _FOLD)

HOURLY_METRIC_SNAPSHOTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM metric_events),
h AS (SELECT DISTINCT site, key, date_trunc('hour', ts) AS hour FROM ev),
a AS (SELECT h.site, h.key, h.hour,
             (SELECT max(seq) FROM ev e WHERE e.site = h.site AND e.key = h.key AND e.op IN ('set', 'reset')
                AND e.ts < h.hour + INTERVAL 1 HOUR) AS aseq
      FROM h),
f AS (SELECT a.*, x.op, x.num AS a_num, x.text AS a_text,
             (SELECT sum(coalesce(i.num, 1.0)) FROM ev i
              WHERE i.site = a.site AND i.key = a.key AND i.op = 'increment' AND i.ts < a.hour + INTERVAL 1 HOUR
                AND (a.aseq IS NULL OR i.seq > a.aseq)) AS inc
      FROM a LEFT JOIN ev x ON x.seq = a.aseq)
SELECT site, key, hour,
       CASE WHEN op = 'set' AND a_num IS NULL THEN NULL
            ELSE CAST(CASE WHEN op = 'set' THEN a_num ELSE 0.0 END + coalesce(inc, 0.0) AS DOUBLE) END AS num,
       CASE WHEN op = 'set' AND a_num IS NULL THEN a_text END AS text
FROM f"""

# Latest status event per site and service, and the first message after it.
SERVICE_STATES_SQL = """
WITH ev AS (SELECT * FROM service_events WHERE service IN ('bridge', 'dedup', 'archiver', 'syncer')),
grid AS (SELECT s.site, v.service FROM (SELECT DISTINCT site FROM service_events) s,
         (VALUES ('bridge'), ('dedup'), ('archiver'), ('syncer')) v(service)),
l AS (SELECT site, service, max(seq) FILTER (WHERE kind = 'status') AS s_seq,
             count(*) FILTER (WHERE kind = 'message') AS message_count,
             max(ts) FILTER (WHERE kind = 'message') AS last_message_time
      FROM ev GROUP BY site, service),
x AS (SELECT l.*, s.status AS s_status, s.error AS s_error, s.ts AS s_ts,
             (SELECT min_by(m.ts, m.seq) FROM ev m WHERE m.site = l.site AND m.service = l.service
                AND m.kind = 'message' AND m.seq > l.s_seq) AS first_msg_ts
      FROM l LEFT JOIN ev s ON s.seq = l.s_seq),
y AS (SELECT *, s_status = 'error' AND first_msg_ts IS NOT NULL AS restored FROM x)
SELECT g.site, g.service,
       CASE WHEN y.s_seq IS NULL THEN 'stopped' WHEN restored THEN 'running' ELSE s_status END AS status,
       CASE WHEN NOT restored AND s_status = 'error' THEN s_error END AS error,
       coalesce(message_count, 0) AS message_count, last_message_time,
       CASE WHEN restored THEN first_msg_ts ELSE s_ts END AS last_update
FROM grid g LEFT JOIN y ON g.site = y.site AND g.service = y.service"""

# Status after every event, then runs of error between changes.
SERVICE_ERROR_EPISODES_SQL = """
WITH ev AS (SELECT * FROM service_events WHERE service IN ('bridge', 'dedup', 'archiver', 'syncer')),
g AS (SELECT *, max(CASE WHEN kind = 'status' THEN seq END) OVER (
                  PARTITION BY site, service ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gov
      FROM ev),
m AS (SELECT g.*, s.status AS gov_status,
             row_number() OVER (PARTITION BY g.site, g.service, g.gov, g.kind ORDER BY g.seq) AS nth
      FROM g LEFT JOIN ev s ON s.seq = g.gov),
setting AS (
  SELECT site, service, seq, ts, error, kind, status AS after FROM m WHERE kind = 'status'
  UNION ALL
  SELECT site, service, seq, ts, NULL, kind, 'running' FROM m
  WHERE kind = 'message' AND gov_status = 'error' AND nth = 1),
p AS (SELECT *, lag(after) OVER (PARTITION BY site, service ORDER BY seq) AS before FROM setting),
s AS (SELECT *, CASE WHEN after = 'error' AND coalesce(before, '') <> 'error' THEN 1 ELSE 0 END AS start FROM p),
e AS (SELECT *, sum(start) OVER (PARTITION BY site, service ORDER BY seq) AS episode FROM s),
b AS (SELECT site, service, episode,
             min(seq) FILTER (WHERE coalesce(after, '') <> 'error') AS end_seq
      FROM e WHERE episode > 0 GROUP BY site, service, episode)
SELECT e.site, e.service,
       min(e.ts) FILTER (WHERE e.start = 1) AS started_at,
       min_by(e.ts, e.seq) FILTER (WHERE e.seq = b.end_seq) AS ended_at,
       min_by(e.error, e.seq) FILTER (WHERE e.start = 1) AS first_error,
       count(*) FILTER (WHERE e.kind = 'status' AND e.after = 'error'
                          AND (b.end_seq IS NULL OR e.seq < b.end_seq)) AS error_events
FROM e JOIN b ON e.site = b.site AND e.service = b.service AND e.episode = b.episode
GROUP BY e.site, e.service, e.episode"""


def pipeline_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the bridge, dedup and archiver counters as a readable stage report."""
    return MT.pipeline_report(metric_events(spark, root))
