"""Service status derived from the service event log.

Per site and service, events apply in ``seq`` order. A ``status`` event sets
the status (and its error text when the status is ``error``). A ``message``
event counts as traffic, and the first message after an error sets the
status back to ``running`` and clears the error. A service with no status
event is ``stopped``.

The latest state needs no window: the latest status event and the first
message after it are found by partial aggregations and small joins. Error
episodes need each status event's predecessor, found by the block scans of
``msglake.functions.scans`` so that a busy service is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions import scans
from msglake.session import checkpoint_root

# Services that report status; events of any other service are ignored.
REGISTERED_SERVICES = ("bridge", "dedup", "archiver", "syncer")

KEYS = ["site", "service"]


def _registered(events: DataFrame, services) -> DataFrame:
    return events.filter(F.col("service").isin(*services))


def service_states(events: DataFrame, services=REGISTERED_SERVICES) -> DataFrame:
    """One row per site of the log and registered service: status, error, counts, times."""
    ev = _registered(events, services).select("seq", "ts", "site", "service", "kind", "status", "error")
    is_status = F.col("kind") == "status"
    is_msg = F.col("kind") == "message"
    latest = ev.groupBy(*KEYS).agg(
        F.max(F.when(is_status, F.col("seq"))).alias("s_seq"),
        F.count_if(is_msg).alias("message_count"),
        F.max(F.when(is_msg, F.col("ts"))).alias("last_message_time"))
    # The latest status event's own fields: one row per key, found by seq.
    status_rows = ev.filter(is_status).select("seq", "status", "error", F.col("ts").alias("s_ts"))
    latest = latest.join(status_rows, latest["s_seq"] == status_rows["seq"], "left").drop("seq")
    # The first message after an error status restores ``running``.
    msgs = ev.filter(is_msg).select(*KEYS, F.col("seq").alias("m_seq"), F.col("ts").alias("m_ts"))
    errs = latest.filter(F.col("status") == "error").select(*KEYS, "s_seq")
    restore = (msgs.join(errs, KEYS).filter(F.col("m_seq") > F.col("s_seq"))
               .groupBy(*KEYS).agg(F.min_by("m_ts", "m_seq").alias("r_ts")))
    state = latest.join(restore, KEYS, "left")
    restored = F.col("r_ts").isNotNull()
    status = (F.when(F.col("s_seq").isNull(), "stopped").when(restored, "running").otherwise(F.col("status")))
    error = F.when(~restored & (F.col("status") == "error"), F.col("error"))
    last_update = F.when(restored, F.col("r_ts")).otherwise(F.col("s_ts"))
    state = state.select(*KEYS, status.alias("status"), error.alias("error"), "message_count",
                         "last_message_time", last_update.alias("last_update"), F.lit(True).alias("_seen"))
    # Every site of the log gets every registered service.
    grid = events.select("site").distinct().select(
        "site", F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
    out = grid.join(state, KEYS, "left")
    return out.select(
        *KEYS, F.when(F.col("_seen").isNull(), F.lit("stopped")).otherwise(F.col("status")).alias("status"),
        "error",
        F.coalesce("message_count", F.lit(0)).cast("long").alias("message_count"),
        "last_message_time", "last_update")


def error_episodes(events: DataFrame, services=REGISTERED_SERVICES,
                   block: int = scans.DEFAULT_BLOCK) -> DataFrame:
    """Periods in error per site and service: start, end (null while open), first error, error events."""
    ev = _registered(events, services).select("seq", "ts", "site", "service", "kind", "status", "error")
    ev = ev.withColumn("_status_seq", F.when(F.col("kind") == "status", F.col("seq")))
    # For every event, the latest status event strictly before it.
    ev = scans.last_before(ev, KEYS, "seq", "_status_seq", "prev_status_seq", block)
    # Every later step reads these events; cut the lineage once so the scan
    # is not repeated per branch and a lost executor re-reads the checkpoint.
    checkpoint_root(ev.sparkSession)
    ev = ev.checkpoint(eager=True)
    status_ev = ev.filter(F.col("kind") == "status")
    info = status_ev.select(*KEYS, F.col("seq").alias("g_seq"), F.col("status").alias("g_status"))
    # The restoring message of an error status event: the first message it governs.
    restore = (ev.filter(F.col("kind") == "message")
               .groupBy(*KEYS, F.col("prev_status_seq").alias("g_seq"))
               .agg(F.min_by(F.struct("seq", "ts"), "seq").alias("r")))
    restore = restore.join(info, [*KEYS, "g_seq"]).filter(F.col("g_status") == "error")
    restore = restore.select(*KEYS, "g_seq", F.col("r.seq").alias("r_seq"), F.col("r.ts").alias("r_ts"))
    # Status events with their predecessor's status and whether that one was restored.
    prev = info.join(restore.select(*KEYS, "g_seq", "r_seq"), [*KEYS, "g_seq"], "left").select(
        *KEYS, F.col("g_seq").alias("prev_status_seq"), F.col("g_status").alias("prev_status"),
        F.col("r_seq").alias("prev_r_seq"))
    st = status_ev.join(prev, [*KEYS, "prev_status_seq"], "left")
    # A status that is not ``error`` (a null one included) ends an episode.
    was_error = F.coalesce(F.col("prev_status") == "error", F.lit(False)) & F.col("prev_r_seq").isNull()
    is_err = F.coalesce(F.col("status") == "error", F.lit(False))
    st = st.withColumn("_start", F.when(is_err & ~F.coalesce(was_error, F.lit(False)), 1).otherwise(0))
    st = scans.running_sum(st, KEYS, "seq", "_start", "episode", block)
    st = st.filter(F.col("episode") > 0)
    own_restore = st.join(restore.withColumnRenamed("g_seq", "seq"), [*KEYS, "seq"], "left")
    terminator = F.when(~is_err, F.struct(F.col("seq"), F.col("ts"))).when(
        F.col("r_seq").isNotNull(), F.struct(F.col("r_seq").alias("seq"), F.col("r_ts").alias("ts")))
    return (own_restore.groupBy(*KEYS, "episode").agg(
        F.min(F.when(F.col("_start") == 1, F.struct("seq", "ts", "error"))).alias("s"),
        F.min(terminator).alias("end"),
        F.count_if(is_err).alias("error_events"))
        .select(*KEYS, F.col("s.ts").alias("started_at"), F.col("end.ts").alias("ended_at"),
                F.col("s.error").alias("first_error"), "error_events"))
