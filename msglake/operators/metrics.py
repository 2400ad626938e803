"""Stage counters computed from the data, and folds over the counter log.

Counters over messages are single aggregations with partial aggregation, so
they work the same on a table, on one streaming micro-batch, or through
``observe`` on a running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.functions import messages as M


def ingest_counters(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """``incoming``, ``invalid``, ``published``, ``bytes_received`` and the last time.

    Bytes count admitted payloads only; the last time is over all records.
    """
    n = F.length(payload)
    return raw.agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count_if(n < 2).alias("invalid"),
        F.count_if(n >= 2).alias("published"),
        F.coalesce(F.sum(F.when(n >= 2, n)), F.lit(0)).cast("long").alias("bytes_received"),
        F.max("received_at").alias("last_message_time"))


def dedup_counters(admitted: DataFrame, payload: str = "payload") -> DataFrame:
    """``incoming``, ``invalid``, ``protobuf_stripped``, ``unique``, ``duplicates``, last time.

    ``protobuf_stripped`` counts unwrapped records before deduplication;
    ``unique`` is an exact count of distinct messages, and
    ``incoming = invalid + unique + duplicates``.
    """
    staged = M.with_unwrapped(admitted.select(payload, "received_at"), payload)
    valid = M.is_message_candidate(payload)
    staged = staged.select(valid.alias("valid"), F.when(valid, F.col("msg")).alias("msg"),
                           (valid & F.col("unwrapped")).alias("stripped"), "received_at")
    # Distinct messages are counted by a grouped partial aggregation rather
    # than an exact distinct count over one task.
    unique = staged.filter("valid").groupBy("msg").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1))).scalar()
    totals = staged.agg(F.count(F.lit(1)).alias("incoming"),
                        F.count_if(~F.col("valid")).alias("invalid"),
                        F.count_if("stripped").alias("protobuf_stripped"),
                        F.max("received_at").alias("last_message_time"))
    out = totals.select("*", unique.alias("unique"))
    return out.select("incoming", "invalid", "protobuf_stripped", "unique",
                      F.col("unique").alias("outgoing"),
                      (F.col("incoming") - F.col("invalid") - F.col("unique")).alias("duplicates"),
                      "last_message_time")


# --- Folding the counter event log ------------------------------------------
#
# Per site and key, events apply in seq order to a value that starts as the
# number 0: ``set`` stores its number (or its text, or null when it has
# neither), ``reset`` stores 0, and ``increment`` adds its number (1 when
# null) to a numeric value and is ignored on text or null. So the value is
# decided by the last set or reset (the anchor) plus the increments after it,
# and both are found with partial aggregations and joins of per-key tables;
# no key is ever scanned as one window.

ANCHOR_OPS = ("set", "reset")
METRIC_KEYS = ["site", "key"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event: rows sharing a ``seq`` are whole copies of one event.

    A distinct over all columns keys a hash aggregation on them, where
    dropping duplicates by ``seq`` alone would carry the text columns in
    the aggregation buffer and fall back to sorting.
    """
    return events.distinct()


def _value(op: F.Column, a_num: F.Column, a_text: F.Column, inc: F.Column) -> tuple[F.Column, F.Column]:
    is_text = (op == "set") & a_num.isNull() & a_text.isNotNull()
    is_null = (op == "set") & a_num.isNull() & a_text.isNull()
    base = F.when(op == "set", a_num).otherwise(F.lit(0.0))
    num = F.when(is_text | is_null, F.lit(None).cast("double")).otherwise(base + F.coalesce(inc, F.lit(0.0)))
    return num.cast("double"), F.when(is_text, a_text)


def fold_metrics(events: DataFrame, prefix: str | None = None) -> DataFrame:
    """Current value of every counter per site: ``site, key, num, text``."""
    if prefix is not None:
        events = events.filter(F.col("key").startswith(prefix))
    ev = distinct_events(events.select("seq", "site", "key", "op", "num", "text"))
    is_anchor = F.col("op").isin(*ANCHOR_OPS)
    anchors = ev.groupBy(*METRIC_KEYS).agg(F.max(F.when(is_anchor, F.col("seq"))).alias("aseq"))
    ev2 = ev.join(anchors, METRIC_KEYS)
    after = F.col("aseq").isNull() | (F.col("seq") > F.col("aseq"))
    incs = ev2.groupBy(*METRIC_KEYS).agg(
        F.sum(F.when((F.col("op") == "increment") & after, F.coalesce("num", F.lit(1.0)))).alias("inc"))
    anchor_rows = ev2.filter(F.col("seq") == F.col("aseq")).select(
        *METRIC_KEYS, "op", F.col("num").alias("a_num"), F.col("text").alias("a_text"))
    out = incs.join(anchor_rows, METRIC_KEYS, "left")
    num, text = _value(F.col("op"), F.col("a_num"), F.col("a_text"), F.col("inc"))
    return out.select(*METRIC_KEYS, num.alias("num"), text.alias("text"))


def hourly_metric_snapshots(events: DataFrame) -> DataFrame:
    """Each counter's value at the end of every UTC hour in which it changed.

    The value at hour H folds the key's events with ``ts`` before H's end, in
    seq order. Its anchor is the greatest anchor seq up to H, so a key's hours
    fall into runs that share an anchor. An increment after its own run's
    anchor counts from its hour to the end of the run. It counts in a later
    run too if it stands after that run's anchor as well, which only
    increments logged out of order do. Nothing is ever subtracted.
    """
    ev = distinct_events(events.select("seq", "ts", "site", "key", "op", "num", "text"))
    ev = ev.withColumn("hour", F.date_trunc("hour", "ts"))
    is_anchor = F.col("op").isin(*ANCHOR_OPS)
    by_hour = Window.partitionBy(*METRIC_KEYS).orderBy("hour")
    hours = ev.groupBy(*METRIC_KEYS, "hour").agg(F.max(F.when(is_anchor, F.col("seq"))).alias("m"))
    # Hours before a key's first anchor form a run whose anchor lies before every event.
    hours = hours.select(*METRIC_KEYS, "hour", F.coalesce(F.max("m").over(by_hour), F.lit(-(2 ** 63))).alias("aseq"))
    runs = hours.select(*METRIC_KEYS, "aseq").distinct().withColumn(
        "next_aseq", F.lead("aseq").over(Window.partitionBy(*METRIC_KEYS).orderBy("aseq")))

    steps = (ev.where(F.col("op") == "increment")
             .select(*METRIC_KEYS, "hour", "seq", F.coalesce("num", F.lit(1.0)).alias("step"))
             .join(hours.join(runs, [*METRIC_KEYS, "aseq"]), [*METRIC_KEYS, "hour"]))
    own = (steps.where(F.col("seq") >= F.col("aseq")).groupBy(*METRIC_KEYS, "hour").agg(F.sum("step").alias("own")))
    later = runs.select(*METRIC_KEYS, F.col("aseq").alias("run"))
    carried = (steps.where(F.col("seq") > F.col("next_aseq")).join(later, METRIC_KEYS)
               .where((F.col("run") > F.col("aseq")) & (F.col("run") < F.col("seq")))
               .groupBy(*METRIC_KEYS, F.col("run").alias("aseq")).agg(F.sum("step").alias("carried")))

    in_run = Window.partitionBy(*METRIC_KEYS, "aseq").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    anchor_rows = ev.where(is_anchor).select(
        *METRIC_KEYS, F.col("seq").alias("aseq"), "op", F.col("num").alias("a_num"), F.col("text").alias("a_text"))
    snap = (hours.join(own, [*METRIC_KEYS, "hour"], "left").withColumn("own", F.sum("own").over(in_run))
            .join(carried, [*METRIC_KEYS, "aseq"], "left").join(anchor_rows, [*METRIC_KEYS, "aseq"], "left"))
    added = F.coalesce("own", F.lit(0.0)) + F.coalesce("carried", F.lit(0.0))
    num, text = _value(F.col("op"), F.col("a_num"), F.col("a_text"), added)
    return snap.select(*METRIC_KEYS, "hour", num.alias("num"), text.alias("text"))


# --- Stage report -------------------------------------------------------------

# Counters each stage report shows, missing ones as 0.
REPORT_COUNTERS = {
    "bridge": ("incoming", "published", "invalid", "errors", "publish_errors"),
    "dedup": ("incoming", "outgoing", "duplicates", "errors"),
    "archiver": ("incoming", "current_file_messages", "current_file_bytes", "errors"),
}
REPORT_STAGES = tuple(REPORT_COUNTERS)
_REPORT_TEXT_KEYS = ("bridge.last_processed_time", "dedup.last_processed_time", "archiver.last_processed_time",
                     "archiver.current_file", "dedup.db_size")


def _slot(key: str) -> str:
    return key.replace(".", "__")


def pipeline_report(events: DataFrame, as_of=None) -> DataFrame:
    """One row per site and stage: counters (0 when absent), readable sizes and ages.

    The time of the last rotation is the time the archiver last set its
    current file; ages are measured to ``as_of`` (by default the newest
    event in the log).
    """
    current = fold_metrics(events)
    keys = sorted({f"{s}.{c}" for s, cs in REPORT_COUNTERS.items() for c in cs} | set(_REPORT_TEXT_KEYS))
    wide = (current.filter(F.col("key").isin(*keys))
            .withColumn("slot", F.regexp_replace("key", r"\.", "__"))
            .groupBy("site").pivot("slot", [_slot(k) for k in keys])
            .agg(F.first("num").alias("n"), F.first("text").alias("t")))
    rotations = (events.filter((F.col("key") == "archiver.current_file") & (F.col("op") == "set"))
                 .groupBy("site").agg(F.max("ts").alias("last_rotation_ts")))
    sites = events.select("site").distinct()
    wide = sites.join(wide, "site", "left").join(rotations, "site", "left")
    now = (events.agg(F.max("ts")).scalar() if as_of is None
           else (F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of))

    def n(key):
        return F.coalesce(F.col(f"{_slot(key)}_n"), F.lit(0.0))

    def t(key):
        return F.col(f"{_slot(key)}_t")

    def num_or_text(key):
        return F.coalesce(F.col(f"{_slot(key)}_n").cast("string"), t(key), F.lit("0"))

    rows = []
    for stage in REPORT_STAGES:
        counters = REPORT_COUNTERS[stage]
        last_raw = t(f"{stage}.last_processed_time")
        is_arch = stage == "archiver"
        secs = (F.unix_seconds(now) - F.unix_seconds(F.col("last_rotation_ts"))).cast("long")
        rows.append(wide.select(
            "site", F.lit(stage).alias("stage"),
            n(f"{stage}.incoming").alias("incoming"),
            (n(f"{stage}.outgoing") if "outgoing" in counters else
             n(f"{stage}.published") if "published" in counters else F.lit(None).cast("double")).alias("outgoing"),
            (n(f"{stage}.invalid") if "invalid" in counters else F.lit(None).cast("double")).alias("invalid"),
            (n(f"{stage}.duplicates") if "duplicates" in counters else F.lit(None).cast("double")).alias("duplicates"),
            n(f"{stage}.errors").alias("errors"),
            (n(f"{stage}.publish_errors") if stage == "bridge" else F.lit(None).cast("double")).alias("publish_errors"),
            (num_or_text("dedup.db_size") if stage == "dedup" else F.lit(None).cast("string")).alias("db_size"),
            (F.coalesce(t("archiver.current_file"), F.lit("N/A")) if is_arch else F.lit(None).cast("string"))
            .alias("current_file"),
            (n("archiver.current_file_messages") if is_arch else F.lit(None).cast("double")).alias("current_file_messages"),
            (n("archiver.current_file_bytes") if is_arch else F.lit(None).cast("double")).alias("current_file_bytes"),
            (FM.readable_size(n("archiver.current_file_bytes")) if is_arch else F.lit(None).cast("string"))
            .alias("current_file_bytes_human"),
            (F.coalesce(secs, F.lit(0)) if is_arch else F.lit(None).cast("long")).alias("seconds_since_rotation"),
            (FM.duration_text(F.coalesce(secs, F.lit(0))) if is_arch else F.lit(None).cast("string"))
            .alias("time_since_rotation"),
            (FM.age_since("last_rotation_ts", now) if is_arch else F.lit(None).cast("string")).alias("last_rotation"),
            FM.age_text(last_raw, now).alias("last_processed"),
            last_raw.alias("last_processed_raw")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
