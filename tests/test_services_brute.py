"""Service states and error episodes against an event-by-event state machine."""

import pyarrow.parquet as pq
import pytest

from msglake.plans import operations as J

from conftest import spark_rows

REGISTERED = ("bridge", "dedup", "archiver", "syncer")


def _walk(folder=None, rows=None):
    rows = rows if rows is not None else pq.read_table(f"{folder}/service_events.parquet").to_pylist()
    by_key = {}
    for r in rows:
        if r["service"] in REGISTERED:
            by_key.setdefault((r["site"], r["service"]), []).append(r)
    states, episodes = {}, []
    for key, events in by_key.items():
        status, error, last_update, seen_status = None, None, None, False
        messages, last_msg = 0, None
        open_ep = None
        for e in sorted(events, key=lambda x: x["seq"]):
            before = status
            if e["kind"] == "status":
                seen_status = True
                status = e["status"]
                error = e["error"] if status == "error" else None
                last_update = e["ts"]
            elif e["kind"] == "message":
                messages += 1
                last_msg = e["ts"] if last_msg is None else max(last_msg, e["ts"])
                if status == "error":
                    status, error, last_update = "running", None, e["ts"]
            changed = e["kind"] == "status" or (before == "error" and status == "running")
            if changed and status == "error" and before != "error":
                open_ep = [key[0], key[1], e["ts"], None, e["error"], 0]
                episodes.append(open_ep)
            if open_ep is not None and e["kind"] == "status" and status == "error":
                open_ep[5] += 1
            if open_ep is not None and changed and status != "error":
                open_ep[3] = e["ts"]
                open_ep = None
        states[key] = (status if seen_status else "stopped", error, messages, last_msg, last_update)
    return states, episodes


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_episodes_match_the_state_machine(spark, request, which):
    folder = request.getfixturevalue(which)
    _, episodes = _walk(folder)
    got = spark_rows(J.service_error_episodes(spark, folder))[1]
    want = sorted((tuple(e) for e in episodes), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert [g[:2] + g[2:] for g in got] == [tuple(_n(x) for x in w) for w in want]


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_states_match_the_state_machine(spark, request, which):
    folder = request.getfixturevalue(which)
    states, _ = _walk(folder)
    got = {(r.site, r.service): (r.status, r.error, r.message_count, r.last_message_time, r.last_update)
           for r in J.service_states(spark, folder).collect()}
    for key, want in states.items():
        g = got[key]
        assert (g[0], g[1], g[2]) == (want[0], want[1], want[2]), key
        assert _n(g[3]) == _n(want[3]) and _n(g[4]) == _n(want[4]), key


def _n(v):
    import datetime as dt
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def test_made_up_log_with_a_null_status(spark):
    """A made-up log: error, repeated error, a status event with no status, error again, a message."""
    import datetime as dt
    from msglake.operators import services as SV
    t = dt.datetime(2026, 2, 1)
    def ev(seq, kind, status=None, error=None):
        return {"seq": seq, "ts": t + dt.timedelta(minutes=seq), "site": "s1", "service": "dedup",
                "kind": kind, "status": status, "error": error}
    rows = [ev(1, "status", "running"), ev(2, "status", "error", "boom"), ev(3, "status", "error", "again"),
            ev(4, "status", None), ev(5, "status", "error", "third"), ev(6, "message"), ev(7, "message"),
            ev(8, "status", "error", "last"), ev(9, "status", "stopped"), ev(10, "message")]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, site string, service string, kind string, "
                                     "status string, error string")
    states, episodes = _walk(rows=rows)
    got = sorted((r.started_at, r.ended_at, r.first_error, r.error_events) for r in SV.error_episodes(df).collect())
    assert got == sorted((e[2], e[3], e[4], e[5]) for e in episodes)
    assert len(got) == 3 and [g[3] for g in got] == [2, 1, 1]
    for block in (1, 3):
        again = sorted((r.started_at, r.ended_at, r.first_error, r.error_events)
                       for r in SV.error_episodes(df, block=block).collect())
        assert again == got
    state = SV.service_states(df).filter("service = 'dedup'").first()
    assert (state.status, state.error, state.message_count) == ("stopped", None, 3)
