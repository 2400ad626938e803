"""Byte-pair encoding by backtracking, and decoding through an offset table.

An Aho-Corasick pass finds the longest vocabulary token at every position of a
word. The encoder takes it if the merges would really leave it beside the
token before, which a table of compatible pairs tells; else it tries the next
shorter token, and steps back where none fits. The result equals applying the
merges one by one, in time linear in the word's length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msglake.llm.text import documents, made_once, share, utf8

_END = "</w>"
_RAISED = 0x1000
_CACHE = 250_000  # words, pieces and pairs that a process keeps before it drops the older half
_SENT = 1_000_000  # ids that leave a process together
_PLAIN = re.compile(r"[A-Za-z]+(?=[!-&(-/:-@\[-`{-~]|\Z)")  # letters before a sign that is no apostrophe, or the end


def symbols(token: str) -> str:
    """A token with its word end, if it has one, folded into the last character."""
    return token[:-len(_END) - 1] + chr(ord(token[-len(_END) - 1]) + _RAISED) if token.endswith(_END) else token


class Vocabulary:
    """A word-end BPE vocabulary, from the text of a tokenizer file.

    Byte-level vocabularies have one printable character for each byte. Inside,
    a word's last character is raised, because its last byte with the word end
    is one symbol.
    """

    def __init__(self, file: str):
        self.file, spec = file, json.loads(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _END:
            raise ValueError("not a BPE vocabulary with word ends")

        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        # How each token came about: its merge's rank and its two halves.
        self.halves = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(merges)}
        self.id_of = {symbols(token): i for token, i in ids.items() if token not in self.special}
        self.text_of = {i: token.encode() for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}


class Encoder:
    """Encodes pieces of text for one vocabulary and keeps the pairs it has judged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.size = {i: len(s) for s, i in vocabulary.id_of.items()}
        self.automaton = ahocorasick.Automaton()
        for symbols, i in vocabulary.id_of.items():
            self.automaton.add_word(symbols, (len(symbols), i))
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.symbols = {i: s for s, i in vocabulary.id_of.items()}
        self.pairs: dict[tuple[int, int], bool] = {}

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text, ids = self.symbols[token], self.vocabulary.id_of
            self.shorter[token] = next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
        return self.shorter[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` side by side.

        Undo the merges of both tokens, latest first. If at some moment a merge
        across the border comes before the one just undone, the border would
        have been merged away.
        """
        pair = left, right
        if pair not in self.pairs:
            merged, halves = self.vocabulary.merged, self.vocabulary.halves
            # The border is open to a merge that ranks below `until`; a tie goes to the leftmost pair.
            until, fits = (float("inf"), 0), True
            while fits:
                if (merged.get((left, right), float("inf")), 1) < until:
                    fits = False
                    break
                a, b = halves.get(left, (-1,)), halves.get(right, (-1,))
                if a[0] < 0 and b[0] < 0:
                    break
                if a[0] > b[0]:
                    until, left = (a[0], 0), a[2]
                else:
                    until, right = (b[0], 2), b[1]
            self.pairs[pair] = fits
        return self.pairs[pair]

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece of text, one printable character per byte; it must not be empty."""
        text = piece[:-1] + chr(ord(piece[-1]) + _RAISED)
        whole = self.vocabulary.id_of.get(text)
        if whole is not None:
            return [whole]  # the first choice of the loop below, which nothing before it can forbid
        longest, size_of, pairs = [0] * len(text), self.size, self.pairs
        for end, (size, token) in self.automaton.iter(text):
            longest[end - size + 1] = token  # later ends are longer
        out, at, closed, last = [], 0, set(), len(text)
        token = longest[0]
        while at < last:
            end = at + size_of[token]
            if end not in closed:
                fits = pairs.get((out[-1], token)) if out else True
                if fits or fits is None and self.compatible(out[-1], token):
                    out.append(token)
                    at = end
                    token = longest[at] if at < last else -1
                    continue
            shorter = self.next_shorter(token)
            if shorter is None:  # nothing fits here: this place cannot be reached this way
                closed.add(at)
                token = out.pop()
                at -= self.size[token]
            else:
                token = shorter
        return out


class Table:
    """Byte strings laid end to end, with their offsets; looks up many at once."""

    def __init__(self, rows: list[bytes]):
        self.size = np.fromiter(map(len, rows), np.int64, len(rows))
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(rows), np.uint8)

    def join(self, rows: np.ndarray) -> bytes:
        """The chosen strings, end to end."""
        size = self.size[rows]
        ends = np.cumsum(size)
        if not len(rows):
            return b""
        return self.bytes[np.repeat(self.start[rows] - ends + size, size) + np.arange(ends[-1])].tobytes()


class Codec:
    """Encodes texts to ids and decodes ids to text.

    The tokenizer file's own rules normalise a word and cut it into pieces;
    they never join what white space separates, so each distinct word is
    treated once.
    """

    def __init__(self, file: str):
        vocabulary = Vocabulary(file)
        rules = Tokenizer.from_str(vocabulary.file)
        self.normal, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.encoder, self.special = Encoder(vocabulary), vocabulary.special
        self.mark = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        top = max(vocabulary.text_of) + 1
        self.tokens = Table([vocabulary.text_of.get(i, b"") + b" " for i in range(top)])
        self.numerals = Table([b"%d " % i for i in range(top)])
        self.tails: dict[str, list[str]] = {}
        # Ids as packed 32-bit numbers: small, and quick to join.
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode_plain(self, text: str) -> bytes:
        letters = _PLAIN.match(text)
        if letters:  # plain letters are one piece, in lower case, whatever signs follow
            tail = text[letters.end():]
            if tail not in self.tails:
                if len(self.tails) > _CACHE:
                    self.tails.clear()
                self.tails[tail] = [p for p, _ in self.cut(self.normal("x" + tail))][1:]
            pieces = [letters[0].lower(), *self.tails[tail]]
        else:
            pieces = [p for p, _ in self.cut(self.normal(text))]
        for piece in pieces:
            if piece not in self.pieces:
                self.pieces[piece] = array("i", self.encoder.encode(piece)).tobytes()
        return b"".join([self.pieces[piece] for piece in pieces])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.mark is None or not self.mark.search(text):
            return self._encode_plain(text)
        return b"".join([array("i", [self.special[part]]).tobytes() if k % 2 else self._encode_plain(part)
                         for k, part in enumerate(self.mark.split(text))])  # every other part is a special token

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text in UTF-8. Special tokens written out in it count as themselves."""
        for kept in (self.words, self.pieces, self.encoder.pairs):
            if len(kept) > _CACHE:
                for key in list(islice(kept, len(kept) // 2)):
                    del kept[key]
        words, known = text.split(), self.words
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids: their tokens, joined by one space."""
        return self.tokens.join(ids)[:-1]


def read_file(path: str) -> str:
    """The text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(path: str, docs: DataFrame) -> DataFrame:
    """Token ids of each row's ``text``: doc_id, ids (array of int). A null text counts as empty and has no ids."""
    shared = share(docs.sparkSession, read_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = made_once(shared, Codec)
        for batch in batches:
            start, size, encoded = 0, 0, []
            for row, text in enumerate(batch.column(1), 1):
                encoded.append(codec.encode(text.as_py()))
                size += len(encoded[-1])
                if size > _SENT or row == batch.num_rows:
                    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, row - start), ids], ["doc_id", "ids"])
                    start, size, encoded = row, 0, []

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", utf8(F.col("text"))).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(path: str, rows: DataFrame) -> DataFrame:
    """The text of each row's ``ids``, as ``encode`` gives them: doc_id, text. Null ids count as none."""
    shared = share(rows.sparkSession, read_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = made_once(shared, Codec)
        for batch in batches:
            start, size, texts = 0, 0, []
            for row, ids in enumerate(batch.column(1), 1):
                texts.append(codec.decode(ids.values.to_numpy()))
                size += len(ids)
                if size > _SENT or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, row - start), pa.array(texts, pa.string())], ["doc_id", "text"])
                    start, size, texts = row, 0, []

    kind = dict(rows.dtypes)["doc_id"]
    ids = F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids")
    return rows.select("doc_id", ids).mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(path: str, docs: DataFrame) -> DataFrame:
    """Encode and decode each row's ``text``: doc_id, n_tokens, and SHA-256 digests of the ids and the decoded text.

    Ids count in decimal, joined by a space. Both are digested where they are made, so neither leaves its task.
    """
    shared = share(docs.sparkSession, read_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = made_once(shared, Codec)
        for batch in batches:
            tokens, numbers, texts = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                tokens.append(len(ids))
                numbers.append(sha256(codec.numerals.join(ids)[:-1]).hexdigest())
                texts.append(sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(numbers, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", utf8(F.col("text"))).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded with a word-end BPE vocabulary."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(vocabulary, documents(spark, folder))
