"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags over a
text's words. The expression behind a tag, such as ``(MIT OR Apache-2.0) AND
BSD-3-Clause``, is evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import WORD_BYTES, documents, utf8

# Phrases whose places are counted, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notice phrases that only add a label, by the licence's short identifier.
NOTICES = {
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely a text may be reused, by the start of a licence's identifier; the longest start counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5

_EXPRESSION = re.compile(rb"spdx-license-identifier[ \t]*:[ \t]*([a-z0-9.+() \t-]*)")
_TOKEN = re.compile(r"\s*([()]|[a-z0-9.+-]*[a-z0-9+])")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(identifier: str) -> float:
    """The freedom of one licence, by its identifier."""
    known = [start for start in FREEDOM if identifier.startswith(start)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def _names_licence(word: str) -> bool:
    """Whether a word behind an operator is an identifier and not prose: it is known, or has a digit or a hyphen."""
    return word.startswith(tuple(FREEDOM)) or re.search("[0-9-]", word) is not None


def leading_expression(line: str) -> str:
    """A lower-case line up to the first token that cannot continue a complete expression, such as a comment's end.

    An operator followed by an ordinary word belongs to that text: ``mit or later`` is ``mit``.
    """
    end = depth = before_operator = 0
    operand = True  # whether a licence or an opening bracket must come next
    while token := _TOKEN.match(line, end):
        if not operand and token[1] not in _BINDS and not (token[1] == ")" and depth):
            break
        if operand and before_operator and token[1] not in {"(", *_BINDS} and not _names_licence(token[1]):
            return line[:before_operator]
        if token[1] in _BINDS:
            before_operator = end
        depth += (token[1] == "(") - (token[1] == ")")
        operand = token[1] == "(" or token[1] in _BINDS
        end = token.end()
    return line[:end]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences named in an expression and the freedom it grants; None if it is malformed.

    ``or`` lets the user choose the freer side, ``and`` binds to the stricter
    one, and ``with`` adds an exception, which goes half of the way to full
    freedom. ``with`` binds closest, then ``and``, then ``or``.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        how, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if how == "with":
            values.append((left, (1 + a) / 2))
        else:
            values.append((left | right, max(a, b) if how == "or" else min(a, b)))

    operand = True  # whether a licence or an opening bracket must come next
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if operand != (token == "(" or token not in {*_BINDS, ")"}):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            values.append(({token}, freedom(token)))
            operand = False
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def scanner():
    """A function from one text's UTF-8 bytes to its row of ``scan_licenses``."""
    automaton = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: bytes) -> tuple:
        words = text.translate(WORD_BYTES).split()
        # One character per byte, so ASCII phrases match and positions stay simple.
        line = f" {b' '.join(words).decode('latin-1')} "
        found = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
        places, counted, spaces = [], 0, 0
        for at in sorted(at for at, phrase in found if phrase in PHRASES):
            spaces += line.count(" ", counted, at)
            counted = at
            places.append(spaces)
        base = {PHRASES[phrase] for _, phrase in found if phrase in PHRASES}
        more = {NOTICES[phrase] for _, phrase in found if phrase in NOTICES}
        grants = [freedom(label) for label in base | more]
        if any(phrase == TAG for _, phrase in found):
            for match in _EXPRESSION.finditer(text.lower()):
                value = evaluate(leading_expression(match[1].decode()))
                if value:
                    more |= value[0]
                    grants.append(value[1])
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | more)), min(grants, default=0.0))

    return scan


def scan_licenses(text: Column) -> Column:
    """A struct of what a text says about its licence.

    n_words; n_base, first_word and last_word: how often the phrases of
    ``PHRASES`` stand in it, and the smallest and largest word number where
    one starts (null if none); base_labels: their labels; labels: these and
    those of the other notices and of tag expressions, sorted and joined by
    commas; score: the least freedom that any notice or expression grants, 0
    if there is none. Null counts as an empty text. An expression ends where the
    text cannot continue it; a malformed one adds nothing.
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scan = scanner()
        for texts in batches:
            rows = pd.DataFrame([scan(text) for text in texts], dtype=object, columns=[
                "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield rows.astype({"n_words": "int64", "n_base": "int64", "first_word": "Int64", "last_word": "Int64",
                               "score": "float64"})

    return scanned(utf8(text))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return (documents(spark, folder).select("doc_id", scan_licenses(F.col("text")).alias("found"))
            .select("doc_id", "found.*"))
