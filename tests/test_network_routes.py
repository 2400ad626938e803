"""Policy history, routes and site ranking against plain Python versions over the same tables."""

import datetime as dt
import heapq
import itertools
from collections import defaultdict

import pytest

from msglake.operators import coverage as V
from msglake.operators import network as N
from msglake.operators import routes as T
from msglake.plans import sites as J

from test_sites import KNOWN, feed, folder  # fixtures

__all__ = ["feed", "folder"]


def raw(row):
    return tuple(bytes(v) if isinstance(v, bytearray) else [bytes(x) for x in v] if isinstance(v, list) else v for v in row)


def test_policy_history(spark, folder, feed):
    number = lambda b: int.from_bytes(b, "big")
    time = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    graph = {raw(r)[:3]: r for r in J.channel_graph(spark, folder).collect()}
    told = defaultdict(dict)
    for _, _, _, m in feed:
        if m[:2] == KNOWN[2] and len(m) >= 130 and (key := (m[66:98], m[98:106], m[111] & 1)) in graph:
            told[key].setdefault(number(m[106:110]), (not m[111] & 2, number(m[122:126]), number(m[126:130])))
    want = {}
    for key, updates in told.items():
        versions = [(k, [s for s, _ in g]) for k, g in itertools.groupby(sorted(updates.items()), key=lambda u: u[1])]
        for (policy, seconds), after in itertools.zip_longest(versions, versions[1:]):
            want[*key, time(seconds[0])] = (after and time(after[1][0]), bytes(graph[key].source), bytes(graph[key].target),
                                            *policy, len(seconds))
    history = J.channel_policy_history(spark, folder).cache()
    assert {raw(r)[:4]: raw(r)[4:] for r in history.collect()} == want and len(want) > len(told) > 0
    now = {raw(r)[:3]: (r.enabled, r.fee_base, r.fee_rate) for r in N.policies_at(history, "2100-01-01").collect()}
    assert now == {k: (r.enabled, r.fee_base, r.fee_rate) for k, r in graph.items() if r.updated_at}


def fee(edge, x):
    return x + edge.fee_base + x * edge.fee_rate // 1_000_000


def check_routes(edges, payees, amount, rows):
    """Each node's amount is that of a search by growing amount, and its route costs just that."""
    into, channel = defaultdict(list), {}
    for e in edges:
        into[bytes(e.chain), bytes(e.target)].append(e)
        channel[bytes(e.chain), bytes(e.channel), bytes(e.source)] = e
    want = {}
    for chain, payee in payees.items():
        best, queue = {}, [(amount, payee)]
        while queue:
            x, node = heapq.heappop(queue)
            if node not in best:
                best[node] = x
                for e in into[chain, node]:
                    heapq.heappush(queue, (fee(e, x), bytes(e.source)))
        for node, x in best.items():
            for e in into[chain, node]:
                if (source := bytes(e.source)) != payee:
                    want[chain, source] = min(x, want.get((chain, source), x))
    assert {(bytes(r.chain), bytes(r.node)): r.sent for r in rows} == want
    for r in rows:
        node, used = bytes(r.node), []
        for c in r.route:
            used.append(channel[bytes(r.chain), bytes(c), node])
            node = bytes(used[-1].target)
        x = amount
        for e in reversed(used[1:]):
            x = fee(e, x)
        assert node == bytes(r.payee) == payees[bytes(r.chain)] and x == r.sent


def test_cheapest_routes_of_the_feeds(spark, folder):
    edges = J.channel_graph(spark, folder).where("enabled").collect()
    degree = defaultdict(int)
    for r in N.announced_channels(J.site_feed(spark, folder)).collect():
        for node in {bytes(r.node_1), bytes(r.node_2)}:
            degree[bytes(r.chain), node] += 1
    payees = {}
    for (chain, node), _ in sorted(degree.items(), key=lambda d: (-d[1], d[0][1])):
        payees.setdefault(chain, node)
    rows = J.cheapest_routes(spark, folder).collect()
    assert rows
    check_routes(edges, payees, 100_000_000, rows)


def test_long_way_round_costs_less(spark, tmp_path):
    """A made-up network: dear short way, cheap long way, a free loop, parallel channels, a fee beyond any amount."""
    ways = [("a", "b", 0, 0), ("b", "p", 9000, 900), ("b", "c", 0, 0), ("c", "b", 0, 0), ("c", "d", 1, 0), ("d", "p", 5, 10),
            ("d", "p", 5, 9), ("p", "d", 0, 0), ("z", "a", 7, 0), ("y", "z", 2**32 - 1, 2**32 - 1), ("x", "y", 0, 2**32 - 1),
            ("w", "x", 0, 2**32 - 1), ("v", "w", 0, 2**32 - 1), ("lost", "alone", 0, 0)]
    rows = [(b"1", str(i).encode(), s.encode(), t.encode(), base, rate) for i, (s, t, base, rate) in enumerate(ways)]
    edges = spark.createDataFrame(rows, "chain binary, channel binary, source binary, target binary, fee_base long, fee_rate long")
    payees = spark.createDataFrame([(b"1", b"p")], "chain binary, payee binary")
    got = T.cheapest_routes(edges, payees, 10**8, str(tmp_path)).collect()
    check_routes(edges.where("source not in ('v', 'w')").collect(), {b"1": b"p"}, 10**8, [r for r in got if r.node not in (b"v", b"w")])
    assert {bytes(r.node) for r in got} >= {b"a", b"b", b"z", b"y", b"x"} and b"lost" not in {bytes(r.node) for r in got}


def plain_ranking(heard):
    left, seen, out = dict(heard), set(), []
    everything = set().union(*heard.values())
    while left:
        site = min(left, key=lambda s: (-len(left[s] - seen), s.encode()))
        added = len(left.pop(site) - seen)
        seen |= heard[site]
        out.append((len(out) + 1, site, len(heard[site]), added, len(seen) / len(everything)))
    return out


def test_site_ranking(spark, folder, feed):
    heard = defaultdict(set)
    for site, _, _, msg in feed:
        heard[site].add(msg)
    assert [tuple(r) for r in J.rank_sites_by_coverage(spark, folder).orderBy("position").collect()] == plain_ranking(heard)


@pytest.mark.parametrize("compared", [1, 2, 10])
def test_ranking_many_sites(spark, monkeypatch, compared):
    """Made-up sites: overlaps, equals, ties, one that adds nothing."""
    monkeypatch.setattr(V, "COMPARED", compared)
    heard = {f"s{i}": {(i * k * k + k) % 37 for k in range(2 + i % 5)} for i in range(9)} | {"é": {1, 2}, "z": {1, 2}}
    sets = defaultdict(int)
    for message in set().union(*heard.values()):
        sets[tuple(sorted(s for s in heard if message in heard[s]))] += 1
    table = spark.createDataFrame([(list(s), n) for s, n in sets.items()], "sites array<string>, n long")
    assert [tuple(r) for r in V.rank_by_coverage(table).collect()] == plain_ranking(heard)
    assert V.rank_by_coverage(table.limit(0)).count() == 0
