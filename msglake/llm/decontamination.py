"""Finding benchmark passages in documents.

For every benchmark item, each window of a document with as many words as the
item has gets a SimHash fingerprint of its five-word shingles; a document
shorter than the item is one window. Fingerprints are
matched through a multi-index: they are cut into eight blocks of eight bits,
and two fingerprints within the radius agree in some block up to two bits, so
looking up every block finds all of them. Candidates are then checked exactly,
by the weighted similarity of their shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from msglake.llm.text import WORD_BYTES, documents, mix, utf8
from msglake.tables import load

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23  # bits of 64; eight blocks, so one of them differs in at most 23 // 8 = 2 bits
_BLOCKS = 8
_WINDOWS = 20_000  # windows fingerprinted at once
_WEIGHTS = mix(np.arange(1, 2**16 + 1, dtype=np.uint64))  # one for each place in a word; longer words use them again


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word (letters and digits, A-Z in lower case) of a text in UTF-8."""
    data = np.frombuffer(b" " + text.translate(WORD_BYTES), np.uint8)
    letter = data != 0x20
    begins = letter[1:] & ~letter[:-1]
    start = np.flatnonzero(begins) + 1
    if not len(start):
        return np.zeros(0, np.uint64)
    at = np.arange(len(data))
    place = at - np.maximum.accumulate(np.where(np.concatenate([[False], begins]), at, 0))
    return mix(np.add.reduceat(np.where(letter, data * _WEIGHTS[place & 0xFFFF], 0), start))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``SHINGLE`` words, or of all words if there are fewer."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k]
    return mix(total)


def window_fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start on, from running sums of their bits."""
    low, high = int(starts.min()), int(starts.max()) + size
    bits = np.unpackbits(shingles[low:high].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = sums[starts - low + size] - sums[starts - low]
    return np.packbits(2 * ones > size, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists: shared over all occurrences."""
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.bincount(at[:len(left)], minlength=len(values)), np.bincount(at[len(left):], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class BenchmarkIndex:
    """Benchmark items (id, UTF-8 text), indexed by window size and fingerprint blocks."""

    def __init__(self, items: list[tuple[int, bytes]]):
        by_size = defaultdict(list)
        for item, text in items:
            shingles = shingle_hashes(word_hashes(text))
            if len(shingles):
                by_size[len(shingles)].append((item, shingles))
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for g in by_size.values() for _, s in g)]))
        self.seen = np.zeros(1 << 20, bool)  # a quick first look before the exact one
        self.seen[self.shingles & np.uint64(len(self.seen) - 1)] = True
        values = np.arange(256, dtype=np.uint8)
        self.sizes = []
        for size, group in sorted(by_size.items()):
            prints = np.concatenate([window_fingerprints(s, np.zeros(1, np.int64), size) for _, s in group])
            parts = prints.view(np.uint8).reshape(-1, _BLOCKS)
            # near[b, v]: the items whose block b is within reach of value v.
            near = np.bitwise_count(values[None, :, None] ^ parts.T[:, None, :]) <= RADIUS // _BLOCKS
            self.sizes.append((size, group, prints, near))

    def find(self, text: bytes) -> list[tuple[int, int, int, int, float]]:
        """The most similar window of a text for every item found: item, first word, words, differing bits, similarity."""
        words = word_hashes(text)
        shingles = shingle_hashes(words)
        known = np.flatnonzero(self.seen[shingles & np.uint64(len(self.seen) - 1)])
        if len(known):
            place = np.searchsorted(self.shingles, shingles[known]) % len(self.shingles)
            known = known[self.shingles[place] == shingles[known]]
        found = []
        held = np.cumsum(np.bincount(known + 1, minlength=len(shingles) + 1))  # benchmark shingles before each place
        for size, group, prints, near in self.sizes if len(known) else []:
            # A window similar to an item has at least this share of its shingles from the benchmark; others need no fingerprint.
            width = min(size, len(shingles))
            windows = np.flatnonzero(held[width:] - held[:-width] >= SIMILARITY * size)
            best: dict[int, tuple] = {}
            for i in range(0, len(windows), _WINDOWS):
                starts = windows[i:i + _WINDOWS]
                own = window_fingerprints(shingles, starts, width)
                parts = own.view(np.uint8).reshape(-1, _BLOCKS)
                candidate = np.zeros((len(starts), len(group)), bool)
                for block in range(_BLOCKS):
                    candidate |= near[block][parts[:, block]]
                row, item = np.nonzero(candidate)
                bits = np.bitwise_count(own[row] ^ prints[item])
                for start, k, distance in zip(*(x[bits <= RADIUS].tolist() for x in (starts[row], item, bits))):
                    score = similarity(shingles[start:start + width], group[k][1])
                    if score >= SIMILARITY:
                        best[k] = min(best.get(k, (0.0,)), (-score, start, distance))
            found += [(group[k][0], start, min(width + SHINGLE - 1, len(words)), distance, -score)
                      for k, (score, start, distance) in best.items()]
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = 16_000_000) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text): one row for each document and item found in it.

    ``benchmark`` has item_id and text. Returns doc_id, item_id, first_word and
    n_words of the most similar window (the first of equals), differing_bits of
    the fingerprints, and similarity, 0.8 or more. An item with fewer than five
    words is found only where a document consists of just these words. Null or
    empty ones match nothing. Equal items count once. A
    benchmark of more than ``block_bytes`` is matched in blocks of about that
    size, each in a pass of its own, so what is broadcast stays bounded.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, differing_bits int, "
              "similarity double")
    texts = docs.select("doc_id", utf8(F.col("text")))

    def one_pass(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"].encode()) for r in chosen.collect()])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(shared.value)
            for batch in batches:
                rows, found = [], []
                for i, text in enumerate(batch.column(1)):
                    for hit in index.find(text.as_py()):
                        rows.append(i)
                        found.append(hit)
                columns = list(zip(*found)) or [[]] * 5
                types = [item_type, pa.int64(), pa.int64(), pa.int32(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                    ["doc_id", "item_id", "first_word", "n_words", "differing_bits", "similarity"])

        item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(one_pass, range(blocks)))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(documents(spark, folder), load(spark, folder, "benchmark"))
