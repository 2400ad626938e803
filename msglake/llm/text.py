"""Small helpers shared by the text jobs: loading, byte tables for words, stable word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.tables import load

# The six ASCII white-space characters, as a Spark or Python pattern.
SPACES = r"[\x20\x09-\x0D]+"

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

# bytes.translate tables: lower-case A-Z only; and the same with every ASCII
# character but letters and digits turned into a space.
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)
WORD_BYTES = bytes(
    LOWER_ASCII[b] if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return load(spark, folder, "documents")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def doc_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the document's id as text, modulo ``parts``: a stable split; null ids fall in part 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (xor-shift and multiply); equal values stay equal."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def portions(texts: Sequence, most: int = 1_000_000) -> Iterator[list]:
    """``texts`` in lists of about ``most`` characters, so that the words of one list fit in memory."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast plain data for ``made_once``."""
    return spark.sparkContext.broadcast({"value": value})


def made_once(shared: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What ``make`` builds from shared data, built once in each Python process and kept for its later tasks."""
    held = shared.value
    if "made" not in held:
        held["made"] = make(held["value"])
    return held["made"]
