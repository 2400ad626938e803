"""Upload, counter and service jobs against their SQL statements."""

import pytest

from msglake.operators import services as SV
from msglake.plans import operations as J

from conftest import assert_same, duck, spark_rows

CASES = [
    (J.pending_uploads, J.PENDING_UPLOADS_SQL),
    (J.plan_uploads, J.PLAN_UPLOADS_SQL),
    (J.upload_run_summary, J.UPLOAD_RUN_SUMMARY_SQL),
    (J.failed_uploads_to_retry, J.FAILED_UPLOADS_TO_RETRY_SQL),
    (J.current_metrics, J.CURRENT_METRICS_SQL),
    (J.stage_metrics, J.STAGE_METRICS_SQL),
    (J.hourly_metric_snapshots, J.HOURLY_METRIC_SNAPSHOTS_SQL),
    (J.service_states, J.SERVICE_STATES_SQL),
    (J.service_error_episodes, J.SERVICE_ERROR_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_episodes_do_not_depend_on_block_size(spark, root):
    events = J.service_events(spark, root)
    whole = spark_rows(SV.error_episodes(events))[1]
    for block in (1, 2, 7, 50):
        assert spark_rows(SV.error_episodes(events, block=block))[1] == whole


def test_current_value_is_last_hourly_snapshot(spark, root):
    from pyspark.sql import Window, functions as F
    snaps = J.hourly_metric_snapshots(spark, root)
    last = (snaps.withColumn("r", F.row_number().over(Window.partitionBy("site", "key").orderBy(F.desc("hour"))))
            .filter("r = 1").select("site", "key", "num", "text"))
    assert spark_rows(last)[1] == spark_rows(J.current_metrics(spark, root))[1]


def test_pipeline_report(spark, root):
    from pyspark.sql import functions as F
    report = J.pipeline_report(spark, root)
    current = {(r.site, r.key): r for r in J.current_metrics(spark, root).collect()}
    sites = {r.site for r in J.metric_events(spark, root).select("site").distinct().collect()}
    rows = report.collect()
    assert {(r.site, r.stage) for r in rows} == {(s, st) for s in sites for st in ("bridge", "dedup", "archiver")}
    for r in rows:
        for col, key in (("incoming", f"{r.stage}.incoming"), ("errors", f"{r.stage}.errors")):
            want = current.get((r.site, key))
            assert r[col] == (want.num if want is not None and want.num is not None else 0.0)
        if r.stage == "bridge":
            raw = current.get((r.site, "bridge.last_processed_time"))
            assert r.last_processed_raw == (raw.text if raw else None)
            if r.last_processed_raw is None:
                assert r.last_processed == "Never"
            else:
                assert r.last_processed.endswith(" ago") or r.last_processed == "Unknown"
        if r.stage == "archiver":
            assert r.seconds_since_rotation >= 0 and r.current_file_bytes_human.endswith("B")
    assert report.filter(F.col("incoming").isNull()).count() == 0
