"""Physical plans: built-in expressions only, pruned scans, pushed filters, no message-wide window."""

import pytest

from msglake.plans import catalog as PC
from msglake.plans import feed as PF
from msglake.plans import operations as PO

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [PF.hourly_archive_stats, PF.first_seen_messages, PF.new_messages_last_day, PF.feed_dedup_counters,
        PC.store_sync_status, PC.flag_tracked_objects, PC.reconcile_store_manifest, PC.plan_registration,
        PC.sync_status_by_filename, PO.current_metrics, PO.service_states, PO.service_error_episodes,
        PO.hourly_metric_snapshots, PO.upload_run_summary, PO.failed_uploads_to_retry]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_relational_jobs(spark, root, job):
    text = plan(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES), text


def test_feed_scan_reads_only_needed_columns(spark, root):
    text = plan(PF.hourly_archive_stats(spark, root))
    assert "ReadSchema: struct<seq:bigint,received_at:timestamp,payload:binary>" in text
    assert "sent_at" not in text


def test_feed_jobs_use_no_window(spark, root):
    for job in (PF.hourly_archive_stats, PF.first_seen_messages, PF.feed_dedup_counters):
        assert "Window" not in plan(job(spark, root))


def test_stage_prefix_reaches_the_scan(spark, root):
    text = plan(PO.stage_metrics(spark, root))
    assert "StringStartsWith(key,dedup.)" in text


def test_dedup_aggregates_before_the_shuffle(spark, root):
    text = plan(PF.first_seen_messages(spark, root))
    assert "partial_min_by" in text
    assert "SortAggregate" not in text


def test_arrival_key_orders_like_time_then_seq(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from msglake.operators.dedup import arrival_key
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(t, -(2 ** 63)), (t, -1), (t, 0), (t, 2 ** 63 - 1), (t + dt.timedelta(microseconds=1), -(2 ** 63)),
            (dt.datetime(1969, 12, 31, tzinfo=dt.timezone.utc), 5), (dt.datetime(2040, 1, 1, tzinfo=dt.timezone.utc), 0)]
    df = spark.createDataFrame(rows, "received_at timestamp, seq long").withColumn("k", arrival_key())
    by_key = [(r.received_at, r.seq) for r in df.orderBy("k").collect()]
    assert by_key == sorted(by_key)
