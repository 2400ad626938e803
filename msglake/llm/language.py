"""Language identification with unigram pieces, summed over every segmentation.

A fixed public piece vocabulary is shared by all languages. Each language has
its own piece probabilities. A word's probability is the sum over all ways to
cut it into pieces, computed by the forward algorithm; a text's is the product
over its words. The probabilities are learned by expectation-maximisation:
forward and backward sums give each piece's expected count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import doc_remainder, documents, made_once, portions, share

UNDETERMINED = "und"
_MARK = "▁"  # stands before the first letter of every word in the vocabulary
_RUN = re.compile(r"[^\W\d_]{1,30}")  # longer runs of letters are cut every 30 letters
_LIFT = 1e9  # factor per character that keeps the probability of 30 rare letters within a double
_ANY_CHARACTER = 1e-5  # an unknown piece may be any of so many characters
_CACHE = 200_000  # words a task keeps scored before it starts afresh


def load_pieces(path: str) -> list[str]:
    """The word pieces of a SentencePiece model file: letters only, with an optional word mark in front."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == _MARK or p.removeprefix(_MARK).isalpha())


class Lattice:
    """Every way to cut words into pieces, as edges between letter boundaries.

    Any single character may also be cut off as an unknown piece, so each word
    has at least one segmentation.
    """

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        self.length = np.array([len(p) for p in pieces] + [1])
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def edges(self, words: list[str]):
        """Edges (from, to, piece), the depth of each end, and every word's first and last boundary.

        Words are laid out one after another. Only a word's first character is
        the mark, and pieces have it only in front, so no piece spans two words.
        """
        joined = _MARK + _MARK.join(words) if words else ""
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        first = np.cumsum(size) - size
        found = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2)
        last = np.concatenate([found[:, 0], np.arange(len(joined))])
        piece = np.concatenate([found[:, 1], np.full(len(joined), self.unknown)])
        word = np.repeat(np.arange(len(words)), size)
        of = word[last]
        to = last + 1 + of  # each word has one boundary more than characters
        return to - self.length[piece], to, piece, last + 1 - first[of], first + np.arange(len(words)), size


def _sum_over(order: np.ndarray, depth: np.ndarray, target: np.ndarray):
    """Groups of edges with the same depth, and within them the starts of runs with the same target."""
    cuts = np.flatnonzero(np.diff(depth[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        edge = order[a:b]
        at = target[edge]
        runs = np.flatnonzero(np.diff(at, prepend=-1))
        yield edge, at[runs], runs


def _lifted(lattice: Lattice, prob: np.ndarray) -> np.ndarray:
    """Piece probabilities times ``_LIFT`` per character.

    All segmentations of a word have the same characters, so they are lifted alike.
    """
    return prob * _LIFT ** np.minimum(lattice.length, 31)[:, None]  # no longer piece fits into a word


def forward(lattice: Lattice, words: list[str], prob: np.ndarray):
    """Per boundary and language, the lifted probability of everything before it, summed over segmentations."""
    start, to, piece, depth, first, size = lattice.edges(words)
    total = np.zeros((int(size.sum()) + len(words), prob.shape[1]))
    total[first] = 1
    for edge, at, runs in _sum_over(np.lexsort((to, depth)), depth, to):
        total[at] = np.add.reduceat(total[start[edge]] * prob[piece[edge]], runs)
    return total, (start, to, piece, depth, first, size)


def word_logs(lattice: Lattice, words: list[str], lifted: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, from lifted piece probabilities."""
    total, (*_, first, size) = forward(lattice, words, lifted)
    return np.log(total[first + size]) - size[:, None] * np.log(_LIFT)


def letter_runs(word: str) -> list[str]:
    """The runs of letters in what white space separates."""
    found = _RUN.findall(word)
    if not all(map(str.isalpha, found)):  # signs such as a raised two count as letters only for the pattern
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return found


def expected_counts(lattice: Lattice, words: list[str], weight: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """Expected uses of each piece per language over all segmentations; ``weight`` counts each word per language."""
    prob = _lifted(lattice, prob)
    before, (start, to, piece, depth, first, size) = forward(lattice, words, prob)
    after = np.zeros_like(before)
    after[first + size] = 1
    begins = depth - lattice.length[piece]
    for edge, at, runs in _sum_over(np.lexsort((start, -begins)), begins.max() - begins, start):
        after[at] = np.add.reduceat(after[to[edge]] * prob[piece[edge]], runs)
    word = np.searchsorted(first, start, side="right") - 1
    share = before[start] * prob[piece] * after[to] * (weight / before[first + size])[word]
    return np.stack([np.bincount(piece, share[:, k], len(prob)) for k in range(prob.shape[1])], axis=1)


class LanguageModel:
    """Piece probabilities per language, with a scorer for batches of texts."""

    def __init__(self, languages: list[str], pieces: list[str], prob: np.ndarray):
        self.languages, self.pieces, self.prob = languages, pieces, prob

    def scorer(self) -> Callable[[list[str | None]], pd.DataFrame]:
        """A function from texts to (language, score) columns.

        It keeps the words it has scored, up to a bound, for later texts and tasks.
        """
        lattice, names = Lattice(self.pieces), np.array([*self.languages, UNDETERMINED], object)
        lifted, at_once = _lifted(lattice, self.prob), max(500, 80_000 // max(4, len(self.languages)))
        known: dict[str, int] = {}
        table = np.zeros((0, len(self.languages)))

        def add(words: list[str]) -> None:
            """Score what white space separates: the sum over the runs of letters in it."""
            nonlocal table
            rows = [table]
            for i in range(0, len(words), at_once):
                runs = [letter_runs(word) for word in words[i:i + at_once]]
                flat = sorted(set(chain.from_iterable(runs)))
                logs, at = word_logs(lattice, flat, lifted), {run: k for k, run in enumerate(flat)}
                rows.append(np.zeros((len(runs), table.shape[1])))
                of = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
                np.add.at(rows[-1], of, logs[[at[run] for run in chain.from_iterable(runs)]])
            known.update(zip(words, range(len(table), len(table) + len(words))))
            table = np.concatenate(rows)

        def score(texts: list[str | None]) -> pd.DataFrame:
            nonlocal table
            best, share = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
            if len(known) > _CACHE:
                known.clear()
                table = table[:0]
            texts = [text.lower().split() if text and self.languages else [] for text in texts]
            add(sorted(set(chain.from_iterable(texts)).difference(known)))
            for i, words in enumerate(texts):
                logs = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                if logs.any():  # a word with a letter has a probability below one
                    best[i] = logs.argmax()
                    share[i] = 1 / np.exp(logs - logs.max()).sum()
            return pd.DataFrame({"lang_pred": names[best], "score": share})

        return score


def train(labelled: DataFrame, pieces: list[str], sample_per_language: int = 2_000, at_once: int = 200, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities on the columns ``text``, ``lang`` and ``doc_id`` of ``labelled``.

    Rows without text or language are left out. The fit reads about
    ``sample_per_language`` documents of each language, chosen by a hash of
    ``doc_id`` (all, if there are fewer). Every labelled language is learned,
    ``at_once`` of them in one pass. Without any labelled row the model knows no
    language and every prediction is ``und``.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    spark = rows.sparkSession
    share = spark.createDataFrame([(r["lang"], min(1.0, sample_per_language / r["count"])) for r in sizes],
                                  "lang string, share double")
    picked = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)), F.lit(0)) < F.col("share") * 1_000_000
    words = (rows.join(F.broadcast(share), "lang").where(picked)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,30})"), 1)).alias("word"))
             .groupBy("word", "lang").count()
             .groupBy("word").agg(F.collect_list(F.struct("lang", "count")).alias("uses"))
             .repartition(48)).checkpoint()  # the sample is bounded, and its words take long to cut up
    blocks = [languages[i:i + at_once] for i in range(0, len(languages), at_once)]
    return LanguageModel(languages, pieces, np.concatenate([_fit(words, pieces, block, rounds) for block in blocks], axis=1))


def _fit(words: DataFrame, pieces: list[str], languages: list[str], rounds: int) -> np.ndarray:
    """Piece probabilities of some languages from ``words`` (word, uses per language)."""
    spark, index = words.sparkSession, {name: k for k, name in enumerate(languages)}
    prob = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, prob))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, prob = shared.value
            lattice, total = Lattice(pieces), np.zeros_like(prob)
            for batch in batches:
                words, uses = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                weight = np.zeros((len(words), prob.shape[1]))
                for i, pairs in enumerate(uses):
                    for use in pairs:
                        if use["lang"] in index:
                            weight[i, index[use["lang"]]] = use["count"]
                for i in range(0, len(words), 20_000):
                    total += expected_counts(lattice, words[i:i + 20_000], weight[i:i + 20_000], prob)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])],
                                             ["piece", "lang", "uses"])

        sums = (words.mapInArrow(count, "piece long, lang long, uses double")
                .groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas())
        found = np.zeros_like(prob)
        found[sums["piece"], sums["lang"]] = sums["uses"]
        prob = (found + 0.1) / (found.sum(axis=0) + 0.1 * len(found))
        prob[-1] *= _ANY_CHARACTER
        shared.unpersist()
    return prob


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (the language's share of the evidence, 0 to 1) for a text column.

    A text that is null or has no letter is ``und`` with score 0. Equal
    evidence goes to the language that sorts first.
    """
    shared = share(SparkSession.active(), (model.languages, model.pieces, model.prob))

    @F.pandas_udf("lang_pred string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = made_once(shared, lambda parts: LanguageModel(*parts).scorer())
        for texts in batches:
            yield from map(score, portions(texts))

    return scored(text)


def identify_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out (true for the quarter that the model never saw),
    lang_pred and score.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, folder)
    held_out = doc_remainder(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out), load_pieces(vocabulary))
    return (docs.select("doc_id", held_out.alias("held_out"), predict(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))
