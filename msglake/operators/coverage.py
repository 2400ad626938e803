"""Ranking collector sites by the messages that each adds to the others.

Messages collapse to the sets of sites that heard them, with a count per set, so
the ranking reads a small table instead of the feed. It then goes in steps. A step
counts, for every site left, the messages that no ranked site heard. What a site
adds only falls as others are ranked, so this count bounds it from above. The best
few sites are compared exactly by their overlaps, and ranked for as long as none of
the others can come before them. A step ranks one site at least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.operators.dedup import with_digest
from msglake.operators.messages import clean_messages

# Sites compared exactly in one step; their overlaps are at most 2 ** COMPARED rows.
COMPARED = 10


def listener_sets(feed: DataFrame) -> DataFrame:
    """``sites`` (sorted) and ``n``: how many distinct messages exactly these sites heard."""
    heard = with_digest(clean_messages(feed)).select("site", "digest").distinct()
    return (heard.groupBy("digest").agg(F.sort_array(F.collect_list("site")).alias("sites"))
            .groupBy("sites").agg(F.count(F.lit(1)).alias("n")))


def _order(gains: dict[str, int]) -> list[str]:
    """Sites by messages added, most first; among equals, the least name by bytes."""
    return sorted(gains, key=lambda site: (-gains[site], site.encode()))


def _rank_some(left: DataFrame, bounds: dict[str, int]) -> list[tuple[str, int]]:
    """The next sites and what each adds; ``bounds`` says how much each could add at most."""
    order = _order(bounds)
    chosen, after = order[:COMPARED], order[COMPARED:COMPARED + 1]
    overlap = F.array_intersect("sites", F.array(*map(F.lit, chosen)))
    sets = [(set(row["who"]), row["n"]) for row in
            left.select(overlap.alias("who"), "n").where(F.size("who") > 0).groupBy("who").agg(F.sum("n").alias("n")).collect()]
    ranked: list[tuple[str, int]] = []
    while chosen:
        gains = {site: sum(n for who, n in sets if site in who) for site in chosen}
        best = _order(gains)[0]
        # Sites that add nothing more come last, all together.
        if not gains[best] or after and _order({best: gains[best], after[0]: bounds[after[0]]})[0] != best:
            break
        ranked.append((best, gains[best]))
        chosen.remove(best)
        sets = [(who, n) for who, n in sets if best not in who]
    return ranked


def rank_by_coverage(sets: DataFrame) -> DataFrame:
    """One row per site: position, site, messages, added, coverage.

    ``sets`` is that of ``listener_sets``; it is read in every step, so pass a stored
    table. The driver holds one number per site and the overlaps of the few compared.
    """
    spark, ranked = sets.sparkSession, []
    messages: dict[str, int] = {}
    while True:
        done = F.array(*[F.lit(site) for site, _ in ranked]).cast("array<string>")
        left = sets.where(~F.arrays_overlap("sites", done))
        found = left.select(F.explode("sites").alias("site"), "n").groupBy("site").agg(F.sum("n").alias("n")).collect()
        bounds = {row["site"]: row["n"] for row in found}
        messages = messages or bounds
        if not bounds:
            break
        ranked += _rank_some(left, bounds)
    named = {site for site, _ in ranked}
    ranked += [(site, 0) for site in _order({site: 0 for site in messages if site not in named})]
    total, covered, rows = sum(added for _, added in ranked), 0, []
    for position, (site, added) in enumerate(ranked, start=1):
        covered += added
        rows.append((position, site, messages[site], added, covered / total))
    return spark.createDataFrame(rows, "position long, site string, messages long, added long, coverage double")
