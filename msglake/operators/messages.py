"""Admission, filtering and envelope removal for raw feed records.

Each function is a narrow projection or filter, so a chain of them runs as
one pipelined stage next to the scan, on a table or a stream alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions import messages as M


def admit_messages(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Keep every record whose payload has two bytes or more.

    The collector's first stage checks prefixes but lets anything of that
    length through, so unknown types pass here and are dropped later.
    """
    return raw.filter(F.length(payload) >= 2)


def filter_messages(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Keep payloads of two bytes or more that start ``0100``, ``0101``, ``0102`` or ``0A``."""
    return raw.filter(M.is_message_candidate(payload))


def unwrap_envelopes(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Remove one protobuf envelope where valid, so wrapped and bare copies are equal.

    Adds ``msg`` (the normalised bytes), ``msg_type`` and ``unwrapped``, and
    drops the payload column; other columns pass through. A payload that
    starts ``0A`` but fails the envelope checks is kept as it came and
    labelled ``opaque``.
    """
    out = M.with_unwrapped(raw, payload)
    out = out.withColumn("msg_type", M.message_type("msg")).drop(payload)
    front = [c for c in ("seq", "received_at") if c in out.columns]
    rest = [c for c in out.columns if c not in front + ["msg", "msg_type", "unwrapped"]]
    return out.select(*front, "msg", "msg_type", "unwrapped", *rest)


def clean_messages(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Admission, filter and unwrap in one pass: the input of deduplication."""
    return unwrap_envelopes(filter_messages(admit_messages(raw, payload), payload), payload)
