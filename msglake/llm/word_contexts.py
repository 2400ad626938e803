"""Which words follow which: the context restaurants of the language model.

Each word is a restaurant whose dishes are the words after it, and whose new
tables order from the restaurant of all words. Pairs of neighbours are dealt
over blocks by a hash of both words and travel as short strings of packed
arrays, so neither a common word nor a common pair crowds a task.

Frequent words go by their places in a list that every process holds, other
words by negative hashes. What the seating must know of the latter is sent to
the blocks that hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.llm.text import mix

CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.8, 1.0
BLOCK_TOKENS = 3_000_000


def codes(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The places of word keys in the sorted keys ``frequent``; words not in it keep 63 bits of their keys, as negative numbers."""
    other = keys | np.int64(np.iinfo(np.int64).min)
    if not len(frequent):
        return other
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, at, other)


def pair_ids(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of codes."""
    return mix(before.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + word.view(np.uint64))


def squeeze(*columns: np.ndarray) -> bytes:
    """Integer arrays of equal length as one string, byte by byte of all numbers, so that small ones take little room.

    Of the first array the steps are kept, which are small if it ascends.
    """
    columns = [np.ascontiguousarray(c, np.int64) for c in (np.diff(columns[0], prepend=0), *columns[1:])]
    # High bytes that are zero in all numbers are left out.
    widths = [8 if c.min(initial=0) < 0 else (int(c.max(initial=0)).bit_length() + 7) // 8 for c in columns]
    planes = b"".join(c.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes() for c, width in zip(columns, widths))
    return len(columns[0]).to_bytes(8, "little") + bytes(widths) + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(data: bytes, columns: int) -> np.ndarray:
    """The arrays of ``squeeze``, as rows."""
    size, widths = int.from_bytes(data[:8], "little"), data[8:8 + columns]
    planes = np.frombuffer(pa.decompress(data[8 + columns:], size * sum(widths), "zstd", asbytes=True), np.uint8).reshape(-1, size)
    found, start = np.zeros((columns, size), np.int64), 0
    for column, width in zip(found, widths):
        column.view(np.uint8).reshape(-1, 8)[:, :width] = planes[start:start + width].T
        start += width
    np.cumsum(found[0], out=found[0])
    return found


def deal(code: np.ndarray, index: np.ndarray, owner: np.ndarray, blocks: int) -> Iterator[tuple[int, bytes]]:
    """Count the pairs of neighbours in texts laid end to end: for each block, the word before, the word, its owner and n.

    ``code`` has the distinct words' codes, ``index`` the place in it of each
    word of the texts. Every text ends with the end word, which also stands
    before the first word of the next.
    """
    rank = np.argsort(code)
    place = np.empty_like(rank)
    place[rank] = np.arange(len(rank))
    code, index, owners = code[rank], place[index], int(owner.max(initial=0)) + 1
    # One number for each pair and owner, so that equal ones are found by a plain sort.
    own = np.sort((np.roll(index, 1) * len(code) + index) * owners + owner)
    start = np.flatnonzero(np.diff(own, prepend=-1))
    n = np.diff(np.append(start, len(own)))
    pair, owner = np.divmod(own[start], owners)
    before, word = (code[side] for side in np.divmod(pair, len(code)))
    block = ((pair_ids(before, word) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.min_scalar_type(blocks))
    order = np.argsort(block, kind="stable")
    block = block[order].astype(np.int64)
    cuts = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(block)]
    for low, high in zip(cuts, cuts[1:]):
        at = order[low:high]
        yield int(block[low]), squeeze(before[at], word[at], owner[at], n[at])


def gather(rows: DataFrame, *order: str) -> DataFrame:
    """Rows of one block in one partition, one block after another."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(parts, F.col("block") % parts).sortWithinPartitions("block", *order)


def merge(rows: DataFrame) -> DataFrame:
    """The pairs of each block of ``deal``'s rows (block, data): the word before, the word, n, and one table for each pair.

    Those that occur once have a row of their own (single).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((block, data) for batch in batches for block, data in zip(batch.column(0).to_pylist(), batch.column(1)))
        for block, parts in groupby(found, lambda row: row[0]):
            before, word, _, n = np.concatenate([unsqueeze(data.as_py(), 4) for _, data in parts], axis=1)
            order = np.lexsort((word, before))
            before, word = before[order], word[order]
            first = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (word[1:] != word[:-1])]))
            before, word, total = before[first], word[first], np.add.reduceat(n[order], first)
            for single in (True, False):
                own = (total == 1) == single
                if own.any():
                    yield packed(block, before[own], word[own], total[own], np.ones(own.sum(), np.int64)).append_column(
                        "single", pa.array([single]))

    return gather(rows).mapInArrow(run, "block int, data binary, single boolean")


def store(rows: DataFrame, change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """A checkpoint of what ``change`` makes of the rows, in compressed batches, which ``stored`` reads.

    They take a fraction of the room of plain rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in change(batches):
            if batch.num_rows:
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["data"])

    return rows.mapInArrow(run, "data binary").checkpoint()


def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of ``store``."""
    for batch in batches:
        for data in batch.column(0):
            yield from pa.ipc.open_stream(data.as_buffer())


def packed(block: int, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([squeeze(*columns)], pa.binary())], ["block", "data"])


def count_tables(pairs: DataFrame) -> DataFrame:
    """For each word's code: the tables that serve it in all contexts (served), and all tables in its own (opened)."""
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sums(word: np.ndarray, *tables: np.ndarray) -> list[np.ndarray]:
        code, at = np.unique(word, return_inverse=True)
        return [code, *(np.bincount(at, t, len(code)).astype(np.int64) for t in tables)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(1):
                before, word, _, tables = unsqueeze(data.as_py(), 4)
                none = np.zeros_like(tables)
                code, served, opened = sums(np.concatenate([word, before]), np.append(tables, none), np.append(none, tables))
                part = (code % parts).astype(np.min_scalar_type(parts))
                order = np.argsort(part, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    yield packed(int(part[own[0]]), code[own], served[own], opened[own])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((block, data) for batch in batches for block, data in zip(batch.column(0).to_pylist(), batch.column(1)))
        for _, found in groupby(rows, lambda row: row[0]):
            columns = np.concatenate([unsqueeze(data.as_py(), 3) for _, data in found], axis=1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, sums(*columns))], ["code", "served", "opened"])

    return gather(pairs.mapInArrow(run, "block int, data binary")).mapInArrow(add, "code long, served long, opened long")


def with_chances(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs of each block (kind 1) and before them, a row each, what ``words`` says of its rare words (kind 0)."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                both = unsqueeze(data.as_py(), 4)[:2]
                code = np.unique(both[both < 0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), block, np.int32)), pa.array(code)], ["block", "code"])

    rare = pairs.mapInArrow(asked, "block int, code long").join(words.where("code < 0").select("code", "pull", "chance"), "code")
    return rare.withColumn("kind", F.lit(0)).unionByName(pairs.select("block", "data", F.lit(1).alias("kind")), allowMissingColumns=True)


class Chances:
    """How strongly a context draws on the restaurant of all words (pull), and how likely that serves a word (chance)."""

    def __init__(self, pull: np.ndarray, chance: np.ndarray):
        self.frequent = [np.append(values, 1.0) for values in (pull, chance)]
        self.block, self.waiting = -1, []

    def learn(self, batch: pa.RecordBatch) -> None:
        """Take in a batch's rows of kind 0."""
        own = np.flatnonzero(batch.column("kind").to_numpy() == 0)
        if len(own):
            rare = batch.select(["block", "code", "pull", "chance"]).take(pa.array(own))
            self.waiting.append([column.to_numpy() for column in rare.columns])

    def new_table(self, block: int, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The pull of a new table for each pair of a block; blocks come in ascending order."""
        if self.block != block and self.waiting:
            blocks, *values = (np.concatenate(column) for column in zip(*self.waiting))
            self.code, *self.rare = (v[blocks == block] for v in values)
            order = np.argsort(self.code)
            self.code, self.rare = self.code[order], [v[order] for v in self.rare]
            self.waiting = [[column[blocks > block] for column in (blocks, *values)]]
        self.block = block
        product = np.ones(len(word))
        for k, code in enumerate((before, word)):
            value, other = self.frequent[k][np.maximum(code, 0)], code < 0
            if other.any():
                value[other] = self.rare[k][np.searchsorted(self.code, code[other])]
            product *= value
        return product
