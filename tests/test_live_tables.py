"""Archives decoded and services watched as streams: the same result however the input arrives."""

import datetime as dt
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from msglake.plans import streams as PS
from msglake.streaming import silence as SL

from test_sites import utc

SERVICES = ("bridge", "dedup", "archiver", "syncer")


def plain_silences(events, hours=6):
    newest, runs, out = max(utc(e["ts"]) for e in events), defaultdict(list), set()
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["service"] in SERVICES:
            runs[e["site"], e["service"]].append(e)
    for key, run in runs.items():
        status = "stopped"
        for e, after in zip(run, run[1:] + [None]):
            if e["kind"] == "status":
                status = e["status"]
            elif status == "error":
                status = "running"
            until = utc(after["ts"]) if after else newest
            if status == "running" and until - utc(e["ts"]) > dt.timedelta(hours=hours):
                out.add((e["seq"], *key, utc(e["ts"]), until if after else None))
    return out


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_silent_services(spark, request, which):
    folder = request.getfixturevalue(which)
    events = pq.read_table(f"{folder}/service_events.parquet").to_pylist()
    assert {tuple(r) for r in PS.silent_services(spark, folder).collect()} == plain_silences(events)


def test_silences_in_several_batches(spark, tmp_path):
    """Made-up events: exact six hours, an error that a message ends, a silence that lasts and then ends, a replay."""
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    told = [(0, "bridge", "status", "running"), (6, "bridge", "message", None), (13, "bridge", "message", None),
            (13, "dedup", "status", "error"), (14, "dedup", "message", None), (15, "archiver", "message", None),
            (30, "uploader", "message", None), (31, "dedup", "status", "stopped"), (50, "bridge", "status", None),
            (70, "dedup", "message", None)]
    events = [{"seq": i, "ts": start + dt.timedelta(hours=h), "site": "s", "service": s, "kind": k, "status": st}
              for i, (h, s, k, st) in enumerate(told)]
    schema = "seq long, ts timestamp, site string, service string, kind string, status string"
    for number, (a, b) in enumerate([(0, 3), (3, 7), (7, 8), (8, 10)]):
        batch = spark.createDataFrame([tuple(e.values()) for e in events[a:b]], schema)
        for _ in range(2 if number == 1 else 1):
            SL.watch_batch(batch, number, str(tmp_path))
        assert {tuple(r) for r in SL.silences(spark, str(tmp_path)).collect()} == plain_silences(events[:b])
    assert len(plain_silences(events)) == 3


def plain_fields(m):
    """(type, decoded, fields) of one message, read byte by byte."""
    number = lambda a, n: int.from_bytes(m[a:a + n], "big")
    time = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    none = (None,) * 12
    if m[:2] == b"\x01\x00":
        at = 260 + number(258, 2)
        ok = len(m) >= 260 and len(m) >= at + 106
        return "channel_announcement", ok, (m[at:at + 32], m[at + 32:at + 40], m[at + 40:at + 73], m[at + 73:at + 106],
                                            *none[:8]) if ok else none
    if m[:2] == b"\x01\x01":
        at = 68 + number(66, 2)
        ok = len(m) >= 68 and len(m) >= at + 72
        try:
            alias = m[at + 40:at + 72].rstrip(b"\0").decode()
        except UnicodeDecodeError:
            alias = None
        return "node_announcement", ok, (*none[:8], m[at + 4:at + 37], alias, "#" + m[at + 37:at + 40].hex(),
                                         time(number(at, 4))) if ok else none
    if m[:2] == b"\x01\x02":
        ok = len(m) >= 130
        return "channel_update", ok, (m[66:98], m[98:106], None, None, m[111] & 1, not m[111] & 2, number(122, 4),
                                      number(126, 4), None, None, None, time(number(106, 4))) if ok else none
    return "opaque", False, none
