"""Near-duplicate groups of documents by SimHash fingerprints and anchor points.

Two fingerprints that differ in at most three bits differ in at most one bit in
one of their halves. The first 31 bits of each half are covered by the code
words of the perfect Hamming code of length 31: every value is within one bit
of a code word, its anchor. A fingerprint goes to every anchor within two bits,
the covering radius plus the bit it may differ by, so two linked fingerprints
meet at an anchor. Fingerprints are compared only there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import LOWER_ASCII, documents, utf8

MAX_BITS = 3  # the anchors below cover links up to this many differing bits
_CHUNK = 50_000  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text in UTF-8: a bit is set if more than half of the shingles' XXH64 values have it.

    Shingles are runs of ``shingle`` words in lower case, repeats included; a
    shorter text is one shingle, and one without words has fingerprint 0.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``fp`` (the fingerprint as a signed long) of every row of ``docs``; null text counts as empty."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", utf8(F.col("text"))).mapInArrow(run, f"doc_id {kind}, fp long")


def anchor_flips() -> np.ndarray:
    """For each syndrome, the flips of a 31-bit value that lead to its anchors within two bits.

    The syndrome is the xor of the positions (1 to 31) of the set bits; code
    words have 0. One or two flips reach a code word if their positions'
    xor is the syndrome. Rows are padded by repeating the first flip.
    """
    rows = []
    for syndrome in range(32):
        pairs = {frozenset((i, i ^ syndrome)) for i in range(1, 32) if i ^ syndrome not in (0, i)}
        flips = [1 << (syndrome - 1) if syndrome else 0] + [sum(1 << (i - 1) for i in pair) for pair in pairs]
        rows.append(flips + flips[:1] * (16 - len(flips)))
    return np.array(rows, np.uint64)


def anchors(fps: DataFrame) -> DataFrame:
    """Every fingerprint ``fp`` at each of its anchors: columns ``anchor`` and ``fp``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = anchor_flips()
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for half in (0, 1):
                value = (fp >> np.uint64(32 * half)) & np.uint64(2**31 - 1)
                syndrome = np.zeros(len(fp), np.int64)
                for position in range(1, 32):
                    syndrome ^= np.where((value >> np.uint64(position - 1)) & np.uint64(1), position, 0)
                at = (value[:, None] ^ flips[syndrome]) | np.uint64(half << 32)
                used = np.ones(at.shape, bool)
                used[:, 1:] = flips[syndrome][:, 1:] != flips[syndrome][:, :1]
                row, column = np.nonzero(used)
                yield pd.DataFrame({"anchor": at[row, column].view(np.int64), "fp": fp[row].view(np.int64)})

    return fps.select("fp").mapInPandas(run, "anchor long, fp long")


def lowest_linked(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For ``size`` nodes linked pairwise, the lowest node that each can reach."""
    lowest = np.arange(size)
    while True:
        new = lowest.copy()
        np.minimum.at(new, left, lowest[right])
        np.minimum.at(new, right, lowest[left])
        new = new[new]
        if np.array_equal(new, lowest):
            return lowest
        lowest = new


def links_at_anchors(placed: DataFrame, max_bits: int, room: int = 1_000) -> DataFrame:
    """Links (a, b) that join all fingerprints linked at any anchor.

    Of the links within one comparison only stars to the lowest row of each
    linked set are returned, which join the same fingerprints. An anchor with
    more than ``room`` fingerprints is compared in pairs of blocks, each pair in
    its own group, so no task holds a whole busy anchor.
    """
    busy = placed.groupBy("anchor").count().where(F.col("count") > room)
    blocks = F.coalesce(F.ceil(F.col("count") / room), F.lit(1))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                          lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    groups = (placed.join(busy, "anchor", "left")
              .select("anchor", "fp", blocks.alias("blocks"))
              .select("anchor", "fp", F.explode(meeting).alias("pair"))
              .select("anchor", "pair.x", "pair.y", "fp")
              .repartition("anchor", "x", "y").sortWithinPartitions("anchor", "x", "y", "fp"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["anchor", "x", "y"]].to_numpy()
            whole = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1] + 1) if (keys[0] != keys[-1]).any() else 0
            if whole:
                yield linked(rows.iloc[:whole], max_bits)
            rest = rows.iloc[whole:]  # the last group may go on in the next batch
        if rest is not None:
            yield linked(rest, max_bits)

    return groups.mapInPandas(compare, "a long, b long").distinct()


def linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Stars of linked fingerprints within each group of ``rows``, which are sorted by group."""
    keys, fp = rows[["anchor", "x", "y"]].to_numpy(), rows["fp"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    size = np.diff(np.append(first, len(fp)))
    after = np.repeat(first + size, size) - np.arange(len(fp))  # rows from here to the group's end
    left, right = [], []
    at = np.flatnonzero(after > 1)
    step = 1
    while len(at):
        near = at[np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
        at = at[after[at] > step]
    if not left:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    low = lowest_linked(np.concatenate(left), np.concatenate(right), len(fp))
    other = np.flatnonzero(low != np.arange(len(fp)))
    return pd.DataFrame({"a": fp[low[other]], "b": fp[other]})


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node but the roots.

    Large-star and small-star steps in turn: each node hands its neighbours to
    the smallest one, until only stars are left.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, seen = links.select("a", "b").checkpoint(), None
    while (now := state(edges)) != seen:
        seen = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        pair = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("b").alias("b")),
                                 F.struct(F.col("low").alias("a"), F.col("a").alias("b"))))
        edges = large.join(low, "b").select(pair.alias("e")).select("e.*").where("a < b").distinct().checkpoint()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links between fingerprints with at most
    ``max_bits`` differing bits. Texts without words share the fingerprint
    zero. Null ids take part but name a component only if it has no other id.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    prints = fingerprints(docs, shingle).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(links_at_anchors(anchors(firsts), max_bits))
    rooted = firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(documents(spark, folder))
