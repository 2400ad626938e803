"""Scoring texts with a hierarchical Pitman-Yor language model.

Tokens sit in the restaurant of the word before them, whose dishes are words. A
new table orders its word from the restaurant of all words, and a new table
there from the restaurants that spell it byte by byte: each context of up to
three bytes is a restaurant, and its parent is the context without its first
byte. Seats are sampled by Gibbs sweeps: every word's customers are seated
anew given the spelling probabilities, and their tables become the customers
of the spelling restaurants, which are seated anew in turn. The predictive
probabilities of the later sweeps are averaged.

Word counts, seats and sums are spread over the cluster. The driver holds only
the spelling restaurants, whose number is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import doc_remainder, documents, portions, utf8
from msglake.llm.word_contexts import (BLOCK_TOKENS, CONTEXT_DISCOUNT, CONTEXT_STRENGTH, Chances, codes, count_tables, deal,
                                       gather, merge, packed, pair_ids, store, stored, unsqueeze, with_chances)
from msglake.session import shuffles_removed

ORDER = 3  # bytes of context
_STOP = 256  # the symbol after a word's last byte
_SYMBOLS = 257
_CLASSES = 32  # a context byte counts by its low five bits: a to z differ, other bytes share restaurants with them
WORD_DISCOUNT, WORD_STRENGTH = 0.7, 1.0
BYTE_DISCOUNT, BYTE_STRENGTH = 0.5, 1.0
FREQUENT = 1_000_000  # words that every process knows by number
_PORTION = 4_000_000  # characters whose words are numbered at a time


def tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens of texts in UTF-8, the place among them of every token, and how many each text has.

    Tokens are words, with A-Z in lower case, and each text's end, which is the empty word.
    """
    text = pc.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
    # Behind the last space there is an empty word.
    found = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(text, " ", "")))
    flat = found.flatten().view(pa.binary()).dictionary_encode()
    words, index, size = flat.dictionary.to_pylist(), flat.indices.to_numpy().astype(np.int64), found.value_lengths().to_numpy().astype(np.int64)
    del text, found, flat
    pa.default_memory_pool().release_unused()  # else a process keeps the room of its largest portion
    return words, index, size


def word_key(word: bytes) -> int:
    """A signed 64-bit key of a word."""
    key = xxhash.xxh64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def spelling_cells(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(context, symbol) cells of all the words' bytes and stops, one after another, and where each word starts."""
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    first = np.cumsum(size) - size
    symbol = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
    symbol[first + size - 1] = _STOP
    place = np.arange(len(symbol)) - np.repeat(first, size)
    context = np.zeros(len(symbol), np.int64)
    for back in range(1, ORDER + 1):
        earlier = np.concatenate([np.zeros(min(back, len(symbol)), np.int64), symbol[:-back]]) % _CLASSES
        context += np.where(place >= back, earlier, 0) * _CLASSES ** (ORDER - back)
    return context * _SYMBOLS + symbol, first


def spell(prob: np.ndarray, cells: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each word's bytes and stop, from ``spelling_cells``; that of a long word is beyond a double."""
    return np.add.reduceat(np.log10(prob[cells]), first, dtype=float)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample the number of tables that each dish's customers take, seated one after another.

    ``weight`` is the pull of a new table for the dish. The first customer opens
    one. The others come in groups of an eighth of those already seated, so a
    long queue takes few steps; groups are single customers up to 16.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.copy()
    waiting = np.flatnonzero(seated < customers)
    while len(waiting):
        now, opened = seated[waiting], tables[waiting]
        group = np.minimum(np.maximum(now // 8, 1), customers[waiting] - now)
        pull = weight[waiting]
        tables[waiting] += rng.binomial(group, pull / (pull + now - discount * opened))
        seated[waiting] += group
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


def seat_spelling(customers: np.ndarray, prob: list[np.ndarray], taken: list[np.ndarray],
                  rng: np.random.Generator) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """One sweep over the spelling restaurants, longest contexts first.

    ``prob`` and ``taken`` have the last sweep's probabilities and tables per
    restaurant, by context length; the new ones are returned. Tables are the
    customers of the parent, whose contexts lack the earliest byte.
    """
    seats = []
    for order in range(ORDER, -1, -1):
        customers = customers.reshape(-1, _SYMBOLS)
        dish = np.nonzero(customers)
        pull = (BYTE_STRENGTH + BYTE_DISCOUNT * taken[order])[dish[0]] * parent_of(prob, order)[dish]
        tables = np.zeros_like(customers)
        tables[dish] = seat(customers[dish], pull, BYTE_DISCOUNT, rng)
        seats.append((customers, tables))
        # The earliest byte is the lowest digit of a context's number.
        customers = tables.reshape(-1, _CLASSES, _SYMBOLS).sum(axis=1) if order else tables
    after: list[np.ndarray] = []
    for order, (customers, tables) in enumerate(reversed(seats)):
        total = BYTE_STRENGTH + customers.sum(axis=1, keepdims=True)
        new = BYTE_STRENGTH + BYTE_DISCOUNT * tables.sum(axis=1, keepdims=True)
        share = customers - BYTE_DISCOUNT * tables
        share += new * parent_of(after, order)
        share /= total
        after.append(share.astype(np.float32))
    return after, [tables.sum(axis=1) for _, tables in reversed(seats)]


def parent_of(prob: list[np.ndarray], order: int) -> np.ndarray:
    """The parent's probabilities for every context of ``order`` bytes; the root's parent is uniform."""
    return np.repeat(prob[order - 1], _CLASSES, axis=0) if order else np.full((1, _SYMBOLS), 1 / _SYMBOLS)


def pack(prob: list[np.ndarray], seen: np.ndarray) -> tuple:
    """Spelling probabilities without the contexts that have no customers of their own, which equal their parents'."""
    return prob[-2], seen, prob[-1][seen]


def unpack(packed: tuple) -> np.ndarray:
    """Probabilities of every (context, symbol) cell, from ``pack``."""
    parent, seen, own = packed
    prob = np.repeat(parent, _CLASSES, axis=0)
    prob[seen] = own
    return prob.ravel()


@dataclass
class Model:
    """A trained model.

    words has code, n, pull and chance of every word, pairs the seats in
    each word's context, frequent the keys of the most frequent words; tokens
    and types are totals, served and tables those of the restaurant of all words.
    """

    words: DataFrame
    pairs: DataFrame
    frequent: np.ndarray
    blocks: int
    tokens: int
    types: int
    served: int
    tables: float
    spelling: tuple

    @property
    def new_share(self) -> float:
        """Probability that the restaurant of all words takes a word from the spelling restaurants."""
        return new_share(self.served, self.tables)


def new_share(served: int, tables: float) -> float:
    return (WORD_STRENGTH + WORD_DISCOUNT * tables) / (WORD_STRENGTH + served)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the column ``text`` (UTF-8): word and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch.column(0).to_pylist(), 4 * _PORTION):
                words, index, _ = tokens(part)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(np.bincount(index))], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_keys(words: DataFrame) -> np.ndarray:
    """The sorted keys of the most frequent words, ``FREQUENT`` at most."""
    sizes = words.groupBy("n").agg(F.count("*").alias("types")).toArrow().to_pandas().sort_values("n", ascending=False)
    rest = sizes["n"][sizes["types"].cumsum() > FREQUENT]
    chosen = words.where(F.col("n") > int(rest.max() if len(rest) else 0)).select("key").toArrow().to_pandas()
    return np.sort(chosen["key"].to_numpy(np.int64))


def count_pairs(texts: DataFrame, frequent: Broadcast, blocks: int) -> DataFrame:
    """The pairs of neighbours in the column ``text`` (UTF-8), by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch.column(0).to_pylist(), _PORTION):
                words, index, _ = tokens(part)
                code = codes(np.array([word_key(w) for w in words], np.int64), frequent.value)
                block, data = zip(*deal(code, index, np.zeros_like(index), blocks))
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(data, pa.binary())], ["block", "data"])

    return merge(texts.select("text").mapInArrow(run, "block int, data binary"))


def frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """pull, chance and n of the frequent words, by code."""
    table = words.where("code >= 0").select("code", "pull", "chance", "n").toArrow()
    order = np.argsort(table["code"].to_numpy())
    return tuple(table[c].to_numpy()[order] for c in ("pull", "chance", "n"))


def seat_pairs(pairs: DataFrame, words: DataFrame, seed: int) -> DataFrame:
    """Seat every context's customers anew, given what ``words`` says of its words.

    A pair that occurs once has one table in any case, so only the others move.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent_words(words)[:2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = Chances(*shared.value)
        for batch in batches:
            chances.learn(batch)
            for i in np.flatnonzero(batch.column("kind").to_numpy() == 1).tolist():
                block = batch.column("block")[i].as_py()
                before, word, n, tables = unsqueeze(batch.column("data")[i].as_py(), 4)
                order = np.argsort(pair_ids(before, word))
                pull = chances.new_table(block, before, word)
                tables[order] = seat(n[order], pull[order], CONTEXT_DISCOUNT, np.random.default_rng((seed, block)))
                yield packed(block, before, word, n, tables).append_column("single", pa.array([False]))

    several = gather(with_chances(pairs.where("not single"), words), "kind")
    return pairs.where("single").unionByName(several.mapInArrow(run, "block int, data binary, single boolean").checkpoint())


def train(texts: DataFrame, sweeps: int = 4, keep: int = 2, seed: int = 7) -> Model:
    """Fit the model on every row of ``texts`` (column ``text``, UTF-8), averaging the last ``keep`` sweeps.

    Contexts start with one table for each word and are seated anew halfway.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array([word_key(w.as_py()) for w in batch.column(0)], pa.int64()))

    counted = store(count_words(texts), keyed)
    words = counted.mapInArrow(stored, "word binary, n long, key long")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    context = words.sparkSession.sparkContext
    frequent = frequent_keys(words)
    listed = context.broadcast(frequent)
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = parts * (1 + total // (parts * BLOCK_TOKENS))
    pairs = count_pairs(texts, listed, blocks).checkpoint()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stored(batches):
            yield batch.set_column(2, "code", pa.array(codes(batch.column(2).to_numpy(), listed.value)))

    def with_tables(pairs: DataFrame) -> tuple[DataFrame, int]:
        """The words as customers of the restaurant of all words, and the number of these."""
        customers = store(counted.mapInArrow(coded, "word binary, n long, code long").join(count_tables(pairs), "code")
                          .select("word", "served", "code", "n", "opened"))

        def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in stored(batches):
                yield pa.RecordBatch.from_arrays([pa.array([pc.sum(batch.column(1)).as_py()], pa.int64())], ["served"])

        return customers, customers.mapInArrow(serve, "served long").agg(F.coalesce(F.sum("served"), F.lit(0))).first()[0]

    customers, served = with_tables(pairs)
    prob = [np.full((_CLASSES ** order, _SYMBOLS), 1 / _SYMBOLS, np.float32) for order in range(ORDER + 1)]
    taken = [np.zeros(len(p)) for p in prob]
    mean, tables, rng = [np.zeros_like(p) for p in prob], float(types), np.random.default_rng(seed)
    seen = np.zeros(0, np.int64)

    def seated(batch: pa.RecordBatch, chance: np.ndarray, tables: float, rng: np.random.Generator) -> np.ndarray:
        return seat(batch.column(1).to_numpy(), (WORD_STRENGTH + WORD_DISCOUNT * tables) * chance, WORD_DISCOUNT, rng)

    def known_words(sweep: int, spelling: tuple) -> tuple[DataFrame, float]:
        """What the model says of every word, from ``keep`` seatings, and the tables of all words."""
        shared = context.broadcast((spelling, tables))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prob, tables = unpack(shared.value[0]), shared.value[1]
            rng = np.random.default_rng((seed, sweep, TaskContext.get().partitionId()))
            for batch in stored(batches):
                chance = 10.0 ** spell(prob, *spelling_cells(batch.column(0).to_pylist()))
                draws = [seated(batch, chance, tables, rng) for _ in range(keep)]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.mean(draws, axis=0)), pa.array(chance)],
                                                 ["served", "code", "n", "opened", "tables", "spelled"])

        table = store(customers, run).mapInArrow(
            stored, "served long, code long, n long, opened long, tables double, spelled double")
        shared.destroy()
        opened = table.agg(F.coalesce(F.sum("tables"), F.lit(0.0))).first()[0]
        return table.select(
            "code", "n", (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * F.col("opened")).alias("pull"),
            ((F.col("served") - WORD_DISCOUNT * F.col("tables")) / (WORD_STRENGTH + served)
             + new_share(served, opened) * F.col("spelled")).alias("chance")), opened

    for sweep in range(sweeps):
        if sweep and sweep == sweeps // 2:
            pairs = seat_pairs(pairs, known_words(sweeps + 1, pack(prob, seen))[0], seed)
            customers, served = with_tables(pairs)
        shared = context.broadcast((pack(prob, seen), tables))

        def cells_served(batches: Iterator[pa.RecordBatch], sweep=sweep, shared=shared) -> Iterator[pa.RecordBatch]:
            prob, tables = unpack(shared.value[0]), shared.value[1]
            rng = np.random.default_rng((seed, sweep, TaskContext.get().partitionId()))
            served = np.zeros(len(prob) + 1, np.int64)  # last, all tables
            for batch in stored(batches):
                cells, first = spelling_cells(batch.column(0).to_pylist())
                own = seated(batch, 10.0 ** spell(prob, cells, first), tables, rng)
                np.add.at(served, cells, np.repeat(own, np.diff(np.append(first, len(cells)))))
                served[-1] += own.sum()
            cell = np.flatnonzero(served)
            yield pa.RecordBatch.from_arrays([pa.array(np.where(cell < len(prob), cell, -1)), pa.array(served[cell])], ["cell", "n"])

        sums = (customers.mapInArrow(cells_served, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
                .toArrow().to_pandas())
        letters = sums[sums["cell"] >= 0]
        tables = float(sums["n"][sums["cell"] < 0].sum())
        dense = np.zeros(prob[-1].size, np.int64)
        dense[letters["cell"]] = letters["n"]
        shared.destroy()
        prob, taken = seat_spelling(dense, prob, taken, rng)
        if sweep >= sweeps - keep:
            mean = [m + p / keep for m, p in zip(mean, prob)]
        seen = np.flatnonzero(dense.reshape(-1, _SYMBOLS).any(axis=1))
    spelling = pack(mean, seen)
    table, tables = known_words(sweeps, spelling)
    return Model(table, pairs, frequent, blocks, total, types, served, tables, spelling)


def score_texts(docs: DataFrame, model: Model, frequent: float = math.inf) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text); null text counts as empty.

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score
    (log10 probability under add-one word counts) and score (the model's log10
    probability of the text, each word given the one before).

    A word that never followed the one before has the product of what that
    one leaves to new tables and the word's own chance, so the score is a sum
    over words, and a gain for each pair seen in training. The model's frequent
    words are broadcast and scored where the text is read, if they are more than
    one ``frequent``-th of all training tokens. The others are joined with the
    word table, and pairs are sent to the blocks that have their seats.
    """
    spark = docs.sparkSession
    every, vocabulary, blocks = model.tokens, model.types, model.blocks
    listed = (F.col("code") >= 0) & (F.col("n") * F.lit(float(frequent)) > every)
    words = model.words.where(~listed).select(
        "code", F.lit(True).alias("is_word"), "n", F.log10((F.col("n") + 1) / (every + vocabulary + 1)).alias("base"),
        (F.log10(F.col("pull") / (CONTEXT_STRENGTH + F.col("n"))) + F.log10("chance")).alias("own"))
    shared = spark.sparkContext.broadcast((model.frequent, *frequent_words(model.words), model.spelling))

    kind = dict(docs.dtypes)["doc_id"]
    names = ["row", "doc_id", "is_word", "code", "spelled", "n_tokens", "n_known", "base_score", "score"]
    plain = (f"row long, doc_id {kind}, is_word boolean, code long, spelled double, n_tokens long, n_known long, "
             "base_score double, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pull, chance, n, packed_spelling = shared.value
        prob = unpack(packed_spelling)
        # Base, score and whether it is scored here, of every frequent word and, last, of any other.
        table = np.zeros((len(keys) + 1, 3))
        table[:-1] = np.stack([np.log10((n + 1) / (every + vocabulary + 1)),
                               np.log10(pull / (CONTEXT_STRENGTH + n)) + np.log10(chance), np.ones(len(n))], axis=1)
        table[:-1][n * frequent <= every] = 0
        for batch in batches:
            done = 0
            for part in portions(batch.column(2).to_pylist(), _PORTION):
                words, index, size = tokens(part)
                code = codes(np.array([word_key(w) for w in words], np.int64), keys)
                known = table[np.maximum(code, -1)]
                sums = np.add.reduceat(known[index], np.cumsum(size) - size)
                owner = np.repeat(np.arange(len(part)), size)
                other = np.flatnonzero(known[:, 2] == 0)
                spelled = np.zeros(len(words))
                if len(other):
                    spelled[other] = spell(prob, *spelling_cells([words[i] for i in other.tolist()]))
                rare = known[index, 2] == 0
                pair, times = np.unique(owner[rare] * len(words) + index[rare], return_counts=True)
                doc, word = np.concatenate([np.arange(len(part)), pair // len(words)]), pair % len(words)
                own, rows = len(part), len(part) + len(pair)
                fill = np.zeros(len(pair))
                ids = batch.column(0).take(pa.array(doc + done))
                first = ids[0].as_py()
                yield pa.RecordBatch.from_arrays([
                    ids, batch.column(1).take(pa.array(doc + done)), pa.array(np.arange(rows) >= own),
                    pa.array(np.concatenate([ids.to_numpy()[:own], code[word]])),
                    pa.array(np.concatenate([np.zeros(own), spelled[word]])),
                    pa.array(np.concatenate([size, times]).astype(np.int64)),
                    pa.array(np.concatenate([sums[:, 2], fill]).astype(np.int64)),
                    pa.array(np.concatenate([sums[:, 0], fill])), pa.array(np.concatenate([sums[:, 1], fill])),
                    pa.array((np.arange(rows) % blocks).astype(np.int32)), pa.array(np.full(rows, 3, np.int32)),
                    pa.nulls(rows, pa.binary())], [*names, "block", "kind", "data"])
                block, data = zip(*deal(code, index, owner, blocks))
                k = len(block)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(k, first)), pa.nulls(k, batch.column(1).type), pa.array(np.zeros(k, bool)),
                    pa.array(np.full(k, first)), *(pa.nulls(k, t) for t in (pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())),
                    pa.array(block, pa.int32()), pa.array(np.full(k, 2, np.int32)), pa.array(data, pa.binary())],
                    [*names, "block", "kind", "data"])
                done += len(part)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each portion's pairs by the gains of its texts; a row of kind 3 stays as it is."""
        given, held, ids, gain = Chances(*shared.value[1:3]), -1, np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            given.learn(batch)
            kinds, blocks = (batch.column(name).to_numpy() for name in ("kind", "block"))
            data, gains = batch.column("data"), [None] * batch.num_rows
            for i in np.flatnonzero((kinds == 1) | (kinds == 2)).tolist():
                if kinds[i] == 1:
                    before, word, n, tables = unsqueeze(data[i].as_py(), 4)
                    more = np.log10(1 + (n - CONTEXT_DISCOUNT * tables) / given.new_table(blocks[i], before, word))
                    if held != blocks[i]:
                        held, ids, gain = blocks[i], ids[:0], gain[:0]
                    ids, gain = np.append(ids, pair_ids(before, word)), np.append(gain, more)
                    order = np.argsort(ids)
                    ids, gain = ids[order], gain[order]
                elif held == blocks[i]:
                    before, word, owner, n = unsqueeze(data[i].as_py(), 4)
                    own = pair_ids(before, word)
                    order = np.argsort(own)  # a search in ascending order is several times faster
                    own = own[order]
                    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                    gains[i] = np.bincount(owner[order], np.where(ids[at] == own, gain[at] * n[order], 0)).astype(np.float32)
            kept = pa.array(np.flatnonzero((kinds == 3) | [g is not None for g in gains]))
            out = batch.select(names).append_column("gains", pa.array(gains, pa.list_(pa.float32())))
            yield out.take(kept)

    def scored(half: int) -> DataFrame:
        # A document's own row rides along under its row number, which joins with no word.
        row = F.monotonically_increasing_id() + F.lit(half << 62)
        rows = docs.where(doc_remainder(F.col("doc_id"), 2) == half).select(row.alias("row"), "doc_id", utf8(F.col("text")))
        rows = rows.mapInArrow(run, f"{plain}, block int, kind int, data binary")
        rows = gather(rows.unionByName(with_chances(model.pairs, model.words), allowMissingColumns=True), "kind")
        return store(rows, answer).mapInArrow(stored, f"{plain}, gains array<float>")

    # The pairs of all documents take more room than the rest, so one half is on disk at a time.
    with shuffles_removed(spark):
        rows = scored(0).unionByName(scored(1))
    n, times = F.coalesce("n", F.lit(0)), F.when(F.col("is_word"), F.col("n_tokens")).otherwise(0)
    # A new word has only its spelling, which stays a logarithm.
    chance = F.coalesce("own", F.col("spelled") + math.log10(model.new_share))
    # All gains of a portion lie together under its first row, so they are added up before they move again.
    return (rows.join(words, ["is_word", "code"], "left")
            .select("*", F.posexplode_outer("gains").alias("place", "gain"))
            .groupBy((F.col("row") + F.coalesce("place", F.lit(0))).alias("row")).agg(
                F.max("doc_id").alias("doc_id"),
                F.sum(F.when(~F.col("is_word"), F.col("n_tokens"))).alias("n_tokens"),
                F.sum(F.col("n_known") + F.when(n > 0, times).otherwise(0)).alias("n_known"),
                F.sum(F.col("base_score") + times * F.coalesce("base", F.lit(-math.log10(every + vocabulary + 1)))).alias("base_score"),
                F.sum(F.coalesce("gain", F.lit(0.0)) + F.coalesce("score", F.lit(0.0))
                      + F.when(F.col("is_word"), times * chance).otherwise(0.0)).alias("score"))
            .drop("row"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model trained on six sevenths of them.

    Returns doc_id, held_out (true for the seventh left out of training),
    n_tokens, n_known, train_tokens, base_score, score and perplexity (per token;
    infinite where it is beyond a double).
    """
    docs = documents(spark, folder)
    held_out = doc_remainder(F.col("doc_id"), 7) == 2
    with shuffles_removed(spark):
        model = train(docs.where(~held_out).select(utf8(F.col("text")).alias("text")))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
