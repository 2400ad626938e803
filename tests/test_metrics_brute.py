"""Counter folds against an event-by-event fold in plain Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from msglake.operators.metrics import hourly_metric_snapshots
from msglake.plans import operations as J


def _apply(value, e):
    if e["op"] == "set":
        return e["num"] if e["num"] is not None else e["text"]
    if e["op"] == "reset":
        return 0.0
    if e["op"] == "increment" and isinstance(value, float):
        return value + (e["num"] if e["num"] is not None else 1.0)
    return value


def _fold(events):
    value = 0.0
    for e in sorted(events, key=lambda x: x["seq"]):
        value = _apply(value, e)
    return (value, None) if isinstance(value, float) else (None, value)


def _events(folder):
    rows = pq.read_table(f"{folder}/metric_events.parquet").to_pylist()
    unique = {r["seq"]: r for r in rows}  # rows sharing a seq are copies of one event
    by_key = {}
    for r in unique.values():
        by_key.setdefault((r["site"], r["key"]), []).append(r)
    return by_key


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_current_values(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {k: _fold(v) for k, v in _events(folder).items()}
    got = {(r.site, r.key): (r.num, r.text) for r in J.current_metrics(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (num, text) in want.items():
        assert got[k][1] == text, k
        assert (got[k][0] is None and num is None) or abs(got[k][0] - num) < 1e-6 * max(1.0, abs(num)), k


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_hourly_snapshots(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for key, events in _events(folder).items():
        hours = sorted({_utc(e["ts"]).replace(minute=0, second=0, microsecond=0) for e in events})
        for h in hours:
            end = h + dt.timedelta(hours=1)
            want[(*key, h)] = _fold([e for e in events if _utc(e["ts"]) < end])
    got = {(r.site, r.key, r.hour): (r.num, r.text) for r in J.hourly_metric_snapshots(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (num, text) in want.items():
        assert got[k][1] == text, k
        assert (got[k][0] is None and num is None) or abs(got[k][0] - num) < 1e-6 * max(1.0, abs(num)), k


def test_snapshots_keep_small_steps_after_large_ones(spark):
    """A reset forgets a large value exactly, and a late-logged step counts in the hours after it."""
    hour = lambda h: dt.datetime(2026, 2, 1, h, 30, tzinfo=dt.timezone.utc)
    rows = [(1, hour(1), "increment", 1e17), (2, hour(1), "reset", None), (3, hour(1), "increment", 1.0),
            (9, hour(2), "increment", 5.0), (5, hour(3), "reset", None), (6, hour(3), "increment", 2.0),
            (8, hour(4), "set", 10.0)]
    log = spark.createDataFrame([(s, t, "a", "k", op, n, None) for s, t, op, n in rows],
                                "seq long, ts timestamp, site string, key string, op string, num double, text string")
    got = {r.hour.hour: r.num for r in hourly_metric_snapshots(log).collect()}
    assert got == {1: 1.0, 2: 6.0, 3: 7.0, 4: 15.0}
