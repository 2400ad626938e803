"""Site jobs against plain Python versions over the same tables."""

import datetime as dt
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from msglake.plans import sites as J

KNOWN = (b"\x01\x00", b"\x01\x01", b"\x01\x02")


def plain(payload):
    """The message of one payload, or None if it is not kept."""
    if len(payload) < 2 or not (payload[:2] in KNOWN or payload[0] == 10):
        return None
    if payload[0] == 10:
        size = 0
        for i, byte in enumerate(payload[1:11]):
            size |= (byte & 127) << 7 * i
            if byte < 128:
                inner = payload[2 + i:2 + i + size]
                return inner if len(inner) == size and inner[:2] in KNOWN else payload
    return payload


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def feed(folder):
    """(site, time, seq, message), in order of arrival."""
    rows = [(r["site"], utc(r["received_at"]), r["seq"], plain(r["payload"]))
            for r in pq.read_table(f"{folder}/site_feed.parquet").to_pylist()]
    return sorted((r for r in rows if r[3] is not None), key=lambda r: r[1:3])


def first_times(feed):
    first = {}
    for site, time, _, msg in feed:
        first.setdefault((site, msg), time)
    return first


def test_lost_messages_are_archived_once(spark, folder, tmp_path):
    lost = {(r.site, r.bucket_start): r.lost for r in J.archive_vs_feed(spark, folder).where("lost > 0").collect()}
    used = {r["path"] for r in pq.read_table(f"{folder}/archive_files.parquet", columns=["path"]).to_pylist()}
    new = J.backfill_lost_messages(spark, folder, str(tmp_path)).collect()
    assert lost and {(r.site, r.bucket_start): r.messages for r in new} == lost and len(new) == len(lost)
    assert not {r.path for r in new} & used and not {r.path + ".bz2" for r in new} & used
    assert J.backfill_lost_messages(spark, folder, str(tmp_path)).count() == 0


def test_propagation_lag(spark, folder, feed):
    times, want = defaultdict(dict), {}
    for (site, msg), time in first_times(feed).items():
        times[msg][site] = time
    for site in {s for s, *_ in feed}:
        mine = [t for t in times.values() if site in t]
        lags = [(t[site] - min(t.values())).total_seconds() for t in mine if len(t) > 1]
        want[site] = (len(mine), len(lags), lags.count(0), *((statistics.median(lags), max(lags)) if lags else (None, None)))
    got = {r.site: tuple(r[1:]) for r in J.site_propagation_lag(spark, folder).collect()}
    assert got.keys() == want.keys()
    for site in want:
        assert got[site] == pytest.approx(want[site], abs=1e-6), site


def test_channels_and_nodes(spark, folder, feed):
    number = lambda b: int.from_bytes(b, "big")
    time = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    ends, policy, told = {}, {}, {}
    for _, _, _, m in feed:
        if m[:2] == KNOWN[0] and len(m) >= 260 and len(m) >= (at := 260 + number(m[258:260])) + 106:
            ends.setdefault((m[at:at + 32], m[at + 32:at + 40]), (m[at + 40:at + 73], m[at + 73:at + 106]))
        if m[:2] == KNOWN[2] and len(m) >= 130:
            key, seconds = (m[66:98], m[98:106], m[111] & 1), number(m[106:110])
            if key not in policy or policy[key][0] < time(seconds):
                policy[key] = time(seconds), not m[111] & 2, number(m[122:126]), number(m[126:130])
        if m[:2] == KNOWN[1] and len(m) >= 68 and len(m) >= (at := 68 + number(m[66:68])) + 72:
            node, seconds = m[at + 4:at + 37], number(m[at:at + 4])
            if node not in told or told[node][2] < time(seconds):
                try:
                    alias = m[at + 40:at + 72].rstrip(b"\0").decode()
                except UnicodeDecodeError:
                    alias = None
                told[node] = alias, "#" + m[at + 37:at + 40].hex(), time(seconds)
    edges = {(*c, d): (*(n if d == 0 else n[::-1]), *policy.get((*c, d), (None,) * 4)) for c, n in ends.items() for d in (0, 1)}
    raw = lambda row: tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)
    assert {raw(r)[:3]: raw(r)[3:] for r in J.channel_graph(spark, folder).collect()} == edges and edges
    peers, channels = defaultdict(set), defaultdict(set)
    for key, (source, target, *_) in edges.items():
        peers[source].add(target)
        channels[source].add(key[:2])
    want = {n: (*told.get(n, (None,) * 3), len(channels[n]), len(peers[n] - {n})) for n in told.keys() | set(channels)}
    assert {raw(r)[0]: raw(r)[1:] for r in J.node_directory(spark, folder).collect()} == want
