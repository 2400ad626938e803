"""Moving documents from old shards to new ones with the fewest bytes moved.

Documents are gathered into blocks of bounded number. A minimum-cost flow from
the old shards' sizes to the new shards' capacities, where staying is free and
a moved byte costs one, says how many bytes go from which shard to which. Whole
blocks then fill these amounts, largest first, and only the files of shards
that lose or gain a block are written again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglake.llm.text import documents
from msglake.session import run_folder


def cheapest_flow(supply: list[int], capacity: list[int], cost) -> dict[tuple[int, int], int]:
    """Amounts sent from each supply to each capacity at the least total cost.

    ``cost(i, j)`` is the price of one unit. Capacities must hold all
    supplies. Each step sends as much as fits along the cheapest path, which
    may take back earlier amounts.
    """
    sent: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supply), list(capacity)
    while any(left):
        # Cheapest way to every new shard from any old one that has something left.
        price = {("old", i): 0 for i, n in enumerate(left) if n}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        for _ in range(len(supply) + len(capacity)):
            changed = False
            for i in range(len(supply)):
                for j in range(len(capacity)):
                    steps = [(("old", i), ("new", j), cost(i, j))]
                    if sent[i, j]:
                        steps.append((("new", j), ("old", i), -cost(i, j)))
                    for a, b, c in steps:
                        if a in price and price[a] + c < price.get(b, float("inf")):
                            price[b], came[b], changed = price[a] + c, a, True
            if not changed:
                break
        end = min((("new", j) for j, n in enumerate(room) if n), key=lambda b: price[b])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0][1]], room[end[1]], *(sent[b[1], a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            if a[0] == "old":
                sent[a[1], b[1]] += amount
            else:
                sent[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: n for k, n in sent.items() if n}


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """The new shard of each block (old shard, block number, bytes), with equal capacities.

    Every old shard hands its blocks out, largest first, to the new shard that
    still lacks most of its amount, so the small blocks even out the rest.
    """
    olds = sorted({old for old, _, _ in blocks} | set(range(shards)))
    supply = [sum(size for old, _, size in blocks if old == o) for o in olds]
    total = sum(supply)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_flow(supply, capacity, lambda i, j: int(olds[i] != j))
    heaps = defaultdict(list)
    for (i, j), n in flow.items():
        heapq.heappush(heaps[i], (-n, int(olds[i] != j), j))
    place = {o: i for i, o in enumerate(olds)}
    new = [0] * len(blocks)
    for k in sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], blocks[k])):
        old, _, size = blocks[k]
        heap = heaps[place[old]]
        need, moves, j = heap[0]
        heapq.heapreplace(heap, (need + size, moves, j))
        new[k] = j
    return new


def plan_resharding(docs: DataFrame, old_shard: Column, shards: int,
                    blocks_per_shard: int = 2_000) -> tuple[DataFrame, list[int]]:
    """Each row of ``docs`` (doc_id, text) with its size, old_shard, block and new shard; and the shards it changes.

    ``old_shard`` must be 0 or more; null counts as 0. size: the text's bytes
    plus one. A document larger than the mean block makes its own block; there
    can be no more of those than blocks. The others fall into blocks by a hash
    of doc_id. So the number of blocks has a fixed bound, and their sizes alone
    go through the driver. ``before`` counts the rows that precede the block in
    its new shard.
    """
    most = shards * blocks_per_shard
    sized = docs.select("doc_id", "text",
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    sized = sized.withColumn("block", F.when(
        F.col("size") * most > total, -1 - F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**62))
    ).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(blocks_per_shard))))
    sizes = (sized.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
             .orderBy("old_shard", "block").collect())
    new = assign_blocks([(r["old_shard"], r["block"], r["size"]) for r in sizes], shards)
    before, placed, changed = [0] * shards, [], set()
    for r, j in zip(sizes, new):
        placed.append((r["old_shard"], r["block"], j, before[j]))
        before[j] += r["rows"]
        if r["old_shard"] != j:
            changed |= {r["old_shard"], j}
    plan = docs.sparkSession.createDataFrame(placed, "old_shard int, block long, shard int, before long")
    return sized.join(F.broadcast(plan), ["old_shard", "block"]), sorted(changed)


def rewrite(planned: DataFrame, changed: list[int], path: str) -> DataFrame:
    """Write new files under ``path`` for the shards in ``changed``; returns all rows in their new shard.

    Shards whose rows all stay keep the files they have.
    """
    if not changed:
        return planned
    planned.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    written = planned.sparkSession.read.schema(planned.schema).parquet(path)
    return written.unionByName(planned.where(~F.col("shard").isin(changed)))


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows of a shard numbered from 0, block by block, and by doc_id within a block.

    Rows with equal ids stand in any order.
    """
    in_block = Window.partitionBy("old_shard", "block").orderBy("doc_id")
    return rows.withColumn("slot", F.col("before") + F.row_number().over(in_block) - 1)


def reshard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents moved from shards by source to shards of equal bytes.

    Before, a source's documents lie together, so a busy source overfills its
    shard. Returns doc_id, size, text_crc32, law (``bytes``: the shards' sizes
    are near equal), shard, slot, grown_shard (null: this law names no shard
    for a larger number of shards) and old_shard.
    """
    by_source = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % shards
    planned, changed = plan_resharding(documents(spark, folder), by_source, shards)
    rows = rewrite(planned, changed, run_folder(spark, "resharding") + "/documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return number_slots(rows.withColumn("text_crc32", checksum).drop("text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
