"""Exact deduplication of messages, within a batch and against all history.

Identity is the whole message after unwrapping, for all time: a newer copy
never replaces an older one. Arrival order is ``received_at``, then ``seq``.

Grouping by the message plans as a partial hash aggregation before the
shuffle, so a message that makes up a large share of the feed is collapsed
to one row per map task before it moves; no group is ever gathered whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.functions import messages as M
from msglake.functions.ordering import with_position

# History keeps messages with their SHA-256 digest, partitioned by batch.
HISTORY_COLUMNS = ("seq", "received_at", "msg", "msg_type", "unwrapped", "digest", "batch_id")


# Arrival order (received_at, then seq) as one exact number:
# micros * 2**64 + (seq + 2**63). The second term lies in [0, 2**64), so
# comparing keys compares (received_at, seq); 38 digits hold any real date.
_SHIFT = Decimal(2 ** 64)
_BIAS = Decimal(2 ** 63)


def arrival_key(received_at: str = "received_at", seq: str = "seq") -> Column:
    """A decimal(38,0) that orders rows by ``received_at``, then ``seq``.

    A fixed-width key lets ``min_by`` run in a hash aggregation; a struct
    key would make the aggregation sort every row first.
    """
    d = "decimal(38,0)"
    micros = F.unix_micros(received_at).cast(d)
    return (micros * F.lit(_SHIFT).cast(d) + (F.col(seq).cast(d) + F.lit(_BIAS).cast(d))).cast(d)


def dedup_first_seen(messages: DataFrame, keep: tuple[str, ...] = ("shard",)) -> DataFrame:
    """One row per distinct ``msg``: its first arrival, and how many copies came.

    Output: ``seq, received_at, msg, msg_type, unwrapped, copies`` plus the
    ``keep`` columns present in the input, all taken from the first arrival.
    Two rows share an arrival key only when they are the same record
    delivered again, so every ``min_by`` picks from the same row.
    """
    carried = [c for c in keep if c in messages.columns]
    keyed = messages.withColumn("_arrival", arrival_key())
    grouped = keyed.groupBy("msg").agg(
        *[F.min_by(c, "_arrival").alias(c) for c in ("seq", "received_at", "unwrapped", *carried)],
        F.count(F.lit(1)).alias("copies"))
    return grouped.select("seq", "received_at", "msg", M.message_type("msg").alias("msg_type"), "unwrapped",
                          *carried, "copies")


def with_digest(df: DataFrame) -> DataFrame:
    """Add ``digest``, the SHA-256 of ``msg``, declared non-null.

    Cleaned messages are never null (admission needs two bytes). A nullable
    join key would make the optimizer add a not-null filter on it and push
    that filter, with the whole envelope decoding inlined, below the
    projections; a non-null key needs no such filter.
    """
    return df.withColumn("digest", F.coalesce(F.unhex(F.sha2("msg", 256)), F.lit(bytearray())))


def dedup_against_history(batch: DataFrame, history: DataFrame | None) -> DataFrame:
    """Messages of ``batch`` that no earlier batch kept, first arrival only.

    The history is probed without shuffling it: its ``digest`` column is
    semi-joined with the batch's digests (broadcast by adaptive execution
    once measured small, else a sort-merge join), and the few hits are then
    anti-joined from the batch.
    """
    unique = with_digest(dedup_first_seen(batch))
    if history is None:
        return unique
    hits = history.select("digest").join(unique.select("digest"), "digest", "left_semi").distinct()
    return unique.join(hits, "digest", "left_anti")


def assign_message_ids(unique: DataFrame, start: int = 0) -> DataFrame:
    """Number messages ``start + 1, start + 2, ...`` in arrival order, with no global window.

    The numbered rows are checkpointed once, so select only the columns the
    ids are needed with (not the message bytes) before calling this.
    """
    return with_position(unique, [F.col("received_at"), F.col("seq")], name="id", start=start)


def history_size(history: DataFrame) -> DataFrame:
    """Messages ever kept: an exact count, 0 for an empty history."""
    return history.agg(F.count(F.lit(1)).alias("messages"))


def duplicate_rates(messages: DataFrame) -> DataFrame:
    """Per UTC day and message type: records, distinct messages, duplicates and their share.

    A message is counted once per day it arrived on. Two partial
    aggregations (per message, then per day and type), so a message that
    makes up a large share of a day is collapsed before it moves.
    """
    day = F.date_trunc("day", "received_at").alias("day")
    per_msg = messages.groupBy(day, "msg_type", "msg").agg(F.count(F.lit(1)).alias("n"))
    rates = per_msg.groupBy("day", "msg_type").agg(F.sum("n").alias("records"),
                                                   F.count(F.lit(1)).alias("unique"))
    duplicates = F.col("records") - F.col("unique")
    return rates.select("day", "msg_type", F.col("records").cast("long").alias("records"), "unique",
                        duplicates.cast("long").alias("duplicates"),
                        (duplicates / F.col("records").cast("double")).alias("duplicate_share"))
