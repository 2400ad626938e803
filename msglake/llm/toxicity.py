"""Toxic texts, found by a support vector machine over a string kernel that sees through disguised insults.

Two words are alike if they share subsequences: five characters in order, with
at most two others between them, so ``st.upid`` and ``stuupid`` stay close to
``stupid``. Two sentences are as alike as their words, summed over all pairs.
That kernel is approximated by landmark words (Nyström), on which a linear
support vector machine learns from sentences labelled like their document.
Its weights fold into one number per subsequence, so a new word is scored
without comparing it with any landmark.

A document's score is a logistic function of its three worst sentences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import doc_remainder, documents, made_once, mix, portions, share
from msglake.tables import load

_LENGTH, _GAPS, _DECAY = 5, 2, 0.5  # characters of a subsequence, most others between them, weight lost by each
_SHIFTS = [(0, *rest) for rest in combinations(range(1, _LENGTH + _GAPS), _LENGTH - 1)]
_FACTORS = mix(np.arange(1, _LENGTH + 1, dtype=np.uint64)) | np.uint64(1)

_START = "^"  # stands before every word, so that its beginning counts
_LONGEST = 32  # longer words are cut into pieces of so many characters
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_SENTENCE = 30  # words after which a sentence without a full stop is cut
_WORST = 3  # sentences that decide about a document
_CACHE = 200_000  # words a process keeps before it starts afresh

Embed = Callable[[list[str]], np.ndarray]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of each word as arrays (number of the word, key, weight); a word's squares sum to 1 or less.

    Weights are divided by what a word of that length can reach, so long words do not outweigh short ones.
    """
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    letters = np.frombuffer("".join(_START + word for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    of = np.repeat(np.arange(len(words)), size)
    parts = letters.astype(np.uint64) * _FACTORS[:, None]
    found, keys, weights, norm = [], [], [], np.zeros(len(words))
    for shift in _SHIFTS:
        span, weight = shift[-1], _DECAY ** (shift[-1] + 1 - _LENGTH)
        norm += np.maximum(size - span, 0) * weight ** 2
        n = max(len(letters) - span, 0)
        inside = of[:n] == of[span:]
        key = sum(parts[k, at:at + n] for k, at in enumerate(shift))
        found.append(of[:n][inside])
        keys.append(mix(key[inside]))
        weights.append(np.full(len(keys[-1]), weight))
    word = np.concatenate(found)
    return word, np.concatenate(keys), np.concatenate(weights) / np.sqrt(norm)[word]


class WordValues:
    """Sums a row of numbers per subsequence over each word; subsequences it does not know count nothing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.maybe = np.zeros(1 << 22, bool)  # passes every known key and few others
        self.maybe[self._slot(keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(42)).astype(np.int64)

    def __call__(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self.values.shape[1]), np.float32)
        for i in range(0, len(words), 5_000):
            word, key, weight = subsequences(words[i:i + 5_000])
            near = self.maybe[self._slot(key)]
            word, key, weight = word[near], key[near], weight[near]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == key)
            known = known[np.argsort(word[known], kind="stable")]
            if len(known):
                first = np.flatnonzero(np.diff(word[known], prepend=-1))
                out[i + word[known][first]] = np.add.reduceat(self.values[at[known]] * weight[known, None], first)
        return out


def plain_word(token: str) -> str:
    """A token in lower case without signs at its ends."""
    return _EDGES.sub("", token)


def tokens(text: str | None) -> list[str]:
    """Lower-case text cut at white space; a line's end counts as a full stop."""
    return (text or "").lower().replace("\n", " . ").split()


def _pieces(word: str) -> list[str]:
    return [word[i:i + _LONGEST] for i in range(0, len(word), _LONGEST)]


class SentenceReader:
    """Turns texts into one row per sentence: the sum of its words' rows.

    Letters that stand alone, three or more in a row, are read as one word.
    """

    def __init__(self, embed: Embed, width: int):
        self.embed = embed
        self.known: dict[str, int] = {}
        self.rows, self.ends, self.letter = np.zeros((0, width), np.float32), np.zeros(0, bool), np.zeros(0, bool)

    def _values(self, words: list[str]) -> np.ndarray:
        cut = [_pieces(word) for word in words]
        of = np.repeat(np.arange(len(words)), [len(c) for c in cut])
        rows = np.zeros((len(words), self.rows.shape[1]), np.float32)
        np.add.at(rows, of, self.embed(list(chain.from_iterable(cut))))
        return rows

    def _learn(self, new: list[str]) -> None:
        words = [plain_word(token) for token in new]
        self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.rows = np.concatenate([self.rows, self._values(words)])
        self.ends = np.concatenate([self.ends, [token[-1] in ".!?" for token in new]]).astype(bool)
        self.letter = np.concatenate([self.letter, [len(word) == 1 for word in words]]).astype(bool)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > _CACHE:
            self.known.clear()
            self.rows, self.ends, self.letter = self.rows[:0], self.ends[:0], self.letter[:0]
        cut = [tokens(text) for text in texts]
        self._learn(sorted(set(chain.from_iterable(cut)).difference(self.known)))
        where = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in cut]
        spelled, places = [], []
        for i, at in enumerate(where):
            edges = np.flatnonzero(np.diff(self.letter[at], prepend=False, append=False))
            for a, b in zip(edges[::2], edges[1::2]):
                if b - a >= 3:
                    spelled.append("".join(map(plain_word, cut[i][a:b])))
                    places.append((i, a))
        extra = dict(zip(places, self._values(spelled))) if spelled else {}
        sums = []
        for i, at in enumerate(where):
            if not len(at):
                sums.append(np.zeros((0, self.rows.shape[1]), np.float32))
                continue
            rows = self.rows[at]
            starts = np.r_[True, self.ends[at][:-1]]
            begin = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
            sums.append((rows, np.flatnonzero((np.arange(len(at)) - begin) % _SENTENCE == 0)))
        for (i, a), row in extra.items():
            sums[i][0][a] += row
        return [s if isinstance(s, np.ndarray) else np.add.reduceat(s[0], s[1]) for s in sums]


@dataclass
class ToxicityModel:
    """Subsequence weights, the machine's threshold, and the logistic function over a document's worst sentences."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    bias: float = 0.0
    curve: np.ndarray = field(default_factory=lambda: np.zeros(_WORST + 2))

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from texts to scores between 0 and 1."""
        evidence = document_evidence(WordValues(self.keys, self.weights[:, None]), self.bias)
        return lambda texts: 1 / (1 + np.exp(-(evidence(texts) @ self.curve[:-1] + self.curve[-1])))


def document_evidence(embed: Embed, bias: float) -> Callable[[list[str | None]], np.ndarray]:
    """A function from texts to rows: margins of the worst sentences, bounded, and the log of the sentences' number."""
    read = SentenceReader(embed, 1)

    def evidence(texts: list[str | None]) -> np.ndarray:
        # A text with fewer sentences gets harmless ones, so a short text is not milder than a long one.
        rows = np.full((len(texts), _WORST + 1), np.clip(bias, -1.5, 1.5))
        for row, sentences in zip(rows, read(texts)):
            worst = np.sort(sentences[:, 0])[::-1][:_WORST] + bias
            row[:len(worst)] = np.clip(worst, -1.5, 1.5)
            row[_WORST] = np.log1p(len(sentences))
        return rows

    return evidence


def _landmarks(sample: DataFrame, toxic: int, clean: int, most: int) -> list[str]:
    """The words that set toxic documents apart from clean ones most."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sorted({piece for t in set(tokens(text)) for piece in _pieces(plain_word(t))})
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int32())],
                                                 ["word", "toxic"])

    seen = (sample.select("text", "toxic").mapInArrow(words, "word string, toxic int").groupBy("word")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    odds = F.log(F.col("bad") / toxic / ((F.col("good") + 0.5) / clean))
    apart = seen.where("bad >= 2 and word <> ''").select("word", (F.col("bad") * odds).alias("gain")).where("gain > 0")
    return [r["word"] for r in apart.orderBy(F.desc("gain"), "word").limit(most).collect()]


def _nystroem(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence keys, and for each the coordinates it adds to a word, in as many directions as landmarks span."""
    word, key, weight = subsequences(landmarks)
    keys, at = np.unique(key, return_inverse=True)
    table = np.zeros((len(keys), len(landmarks)))
    np.add.at(table, (at, word), weight)
    size, direction = np.linalg.eigh(table.T @ table)
    kept = size > 1e-3
    return keys, table @ (direction[:, kept] / np.sqrt(size[kept]))


def _sum_over_tasks(rows: DataFrame, width: int, partial: Callable[..., np.ndarray]) -> np.ndarray:
    """``partial(features, labels, times)`` of every batch of ``rows``, added up; each task sends one array to the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            features = batch.column(0).flatten().to_numpy().reshape(-1, width)
            total = total + partial(features, batch.column(1).to_numpy(), batch.column(2).to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = rows.mapInArrow(add, "total binary").toArrow().column(0)
    return sum(np.frombuffer(part.as_py()) for part in parts)


def _fit_machine(sentences: DataFrame, width: int, toxic_weight: float) -> np.ndarray:
    """Weights and threshold of the linear machine with squared hinge loss, by Newton steps over all sentences."""
    solution, size = np.zeros(width + 1), width + 1
    for _ in range(8):
        now = solution

        def curvature_and_slope(features: np.ndarray, labels: np.ndarray, times: np.ndarray) -> np.ndarray:
            rows = np.c_[features, np.ones(len(features))]
            sign, weight = labels * 2 - 1, np.where(labels == 1, toxic_weight, 1.0) * times
            short = 1 - sign * (rows @ now)
            wrong = short > 0
            rows, pull = rows[wrong], weight[wrong]
            return np.concatenate([((rows * pull[:, None]).T @ rows).ravel(), rows.T @ (pull * sign[wrong] * short[wrong]),
                                   [weight.sum()]])

        total = _sum_over_tasks(sentences, width, curvature_and_slope)
        penalty = 1e-5 * total[-1]
        curvature = total[:size * size].reshape(size, size) + penalty * np.eye(size)
        step = np.linalg.solve(curvature, total[size * size:-1] - penalty * solution)
        solution = solution + step
        if np.abs(step).max() < 1e-3:
            break
    return solution


def _fit_curve(evidence: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression of ``labels`` on ``evidence``: coefficients, then the constant."""
    rows = np.c_[evidence, np.ones(len(evidence))]
    solution = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-rows @ solution))
        curvature = (rows * (weight * chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(rows.shape[1])
        solution = solution - np.linalg.solve(curvature, rows.T @ (weight * (chance - labels)) + 0.01 * solution)
    return solution


def train(labelled: DataFrame, sample_per_label: int = 1_500, landmarks: int = 400) -> ToxicityModel:
    """Fit a model on the columns ``doc_id``, ``text`` and ``toxic`` (0 or 1) of ``labelled``.

    Rows without text or label are left out. The fit reads the whole texts of
    about ``sample_per_label`` documents of each label, chosen by a hash of
    ``doc_id`` (all, if there are fewer). Unless both labels occur, nothing can
    be learned: every text scores near the one label, or 0.5 without any.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        certain = {0: -5.0, 1: 5.0}.get(next(iter(sizes), None), 0.0)
        return ToxicityModel(curve=np.array([0.0] * (_WORST + 1) + [certain]))
    spark = rows.sparkSession
    chance = F.when(F.col("toxic") == 1, sample_per_label / sizes[1]).otherwise(sample_per_label / sizes[0])
    picked = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)), F.lit(0)) < chance * 1_000_000
    # The few ids are found first: where ``labelled`` is a join, texts of other documents need not move for it.
    ids = rows.where(picked).select(F.col("doc_id").alias("picked")).distinct()
    sample = (rows.where(picked).join(F.broadcast(ids), F.col("doc_id").eqNullSafe(F.col("picked")), "left_semi")
              .repartition(24).checkpoint())  # bounded, and read several times
    toxic, clean = (min(sizes[label], sample_per_label) for label in (1, 0))

    keys, coordinates = _nystroem(_landmarks(sample, toxic, clean, landmarks))
    width = coordinates.shape[1]
    if not width:  # no word is long enough to hold a subsequence
        return ToxicityModel(curve=np.array([0.0] * (_WORST + 1) + [np.log(sizes[1] / sizes[0])]))
    shared = spark.sparkContext.broadcast((keys, coordinates))

    def embed_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = SentenceReader(WordValues(*shared.value), width)
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for texts in portions(batch.column(0).to_pylist(), 100_000):
                for found, label in zip(read(texts), labels):  # in this order, no label is taken without a text
                    like_landmarks = found.any(axis=1)
                    others = len(found) - int(like_landmarks.sum())  # all the same row of zeros
                    found = np.concatenate([found[like_landmarks], np.zeros((1, width), np.float32)])
                    times = [1] * (len(found) - 1) + [others]
                    flat = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * width, found.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [flat, pa.array([label] * len(found), pa.int32()), pa.array(times, pa.int32())],
                        ["features", "toxic", "times"])

    sentences = (sample.select("text", "toxic")
                 .mapInArrow(embed_sentences, "features array<float>, toxic int, times int").checkpoint())
    # Most sentences of a toxic document are harmless; the weight makes the machine treat those as such.
    solution = _fit_machine(sentences, width, clean / toxic / 3)
    weights, bias = coordinates @ solution[:-1], float(solution[-1])

    def worst_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = document_evidence(WordValues(keys, weights[:, None]), bias)
        for batch in batches:
            for texts in portions(batch.column(0).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(list(evidence(texts)))], ["evidence"])

    found = {label: np.stack(sample.where(F.col("toxic") == label).select("text")
                             .mapInArrow(worst_sentences, "evidence array<double>").toPandas()["evidence"])
             for label in (0, 1)}
    # The sample holds more toxic documents than the corpus; the weight restores their share.
    weight = [sizes[label] / len(found[label]) for label in (0, 1) for _ in found[label]]
    labels = np.repeat([0, 1], [len(found[0]), len(found[1])])
    curve = _fit_curve(np.concatenate([found[0], found[1]]), labels, np.array(weight) / np.mean(weight))
    shared.unpersist()
    return ToxicityModel(keys, weights, bias, curve)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic; null counts as an empty text."""
    shared = share(SparkSession.active(), (model.keys, model.weights, model.bias, model.curve))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = made_once(shared, lambda parts: ToxicityModel(*parts).scorer())
        for texts in batches:
            yield pd.Series(np.concatenate([score(part) for part in portions(texts)] or [np.zeros(0)]))

    return scored(text)


def score_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out (true for the quarter that the model never saw),
    score and predicted (1 from ``threshold`` on). Documents labelled more than
    once count once for each label.
    """
    docs = documents(spark, folder)
    held_out = doc_remainder(F.col("doc_id"), 4) == 2
    labels = load(spark, folder, "labels", "doc_id", "toxic")
    model = train(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
