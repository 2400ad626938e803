"""Column expressions over binary network messages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first two bytes of a bare message and the type they name.
MESSAGE_TYPES = {
    "0100": "channel_announcement",
    "0101": "node_announcement",
    "0102": "channel_update",
}
# First byte of a protobuf envelope: field 1, length-delimited.
ENVELOPE_TAG = "0A"
# A varint longer than this many bytes is rejected.
MAX_VARINT_BYTES = 10

# Archive file header: ASCII "GSP" and format version 1.
ARCHIVE_HEADER_HEX = "47535001"
ARCHIVE_HEADER = bytes.fromhex(ARCHIVE_HEADER_HEX)

# An envelope tag, then a varint of at most ten bytes: up to nine bytes with
# the continuation bit set, then one without it.
_ENVELOPE_VARINT = r"^0A((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_code(payload: Column | str) -> Column:
    """Hex of the first two bytes, e.g. ``0102``."""
    return F.hex(F.substring(_col(payload), 1, 2))


def message_type(msg: Column | str) -> Column:
    """``channel_announcement``, ``node_announcement``, ``channel_update`` or ``opaque``."""
    code = type_code(msg)
    expr = F.lit("opaque")
    for hex_code, name in MESSAGE_TYPES.items():
        expr = F.when(code == hex_code, name).otherwise(expr)
    return expr


def is_known_type(payload: Column | str) -> Column:
    """True when the first two bytes name channel_announcement, node_announcement or channel_update."""
    return type_code(payload).isin(*MESSAGE_TYPES)


def is_message_candidate(payload: Column | str) -> Column:
    """Two bytes or more, starting with a known type or an envelope tag."""
    p = _col(payload)
    return (F.length(p) >= 2) & (is_known_type(p) | (F.hex(F.substring(p, 1, 1)) == ENVELOPE_TAG))


def _varint_hex(payload: Column) -> Column:
    return F.regexp_extract(F.hex(F.substring(payload, 1, 1 + MAX_VARINT_BYTES)), _ENVELOPE_VARINT, 1)


def _varint_length(varint_hex: Column, n_bytes: Column) -> Column:
    """The declared length, summed as a double from the 7-bit groups, low group first.

    A ten-byte varint cannot overflow a double, and any length that can fit
    a payload is far below 2**53, so it is exact where it matters.
    """
    length = F.lit(0.0)
    for i in range(MAX_VARINT_BYTES):
        group = F.conv(F.substring(varint_hex, 2 * i + 1, 2), 16, 10).cast("long").bitwiseAND(127)
        length = length + F.when(n_bytes > i, group.cast("double") * float(128 ** i)).otherwise(0.0)
    return length


def with_unwrapped(df: DataFrame, payload: str = "payload", msg: str = "msg",
                   flag: str = "unwrapped") -> DataFrame:
    """Add ``msg`` (one envelope layer removed where valid) and the ``unwrapped`` flag.

    The envelope is removed only when its varint ends within ten bytes, the
    declared length fits the payload, and the inner bytes are at least two
    long and start with a known type. Bytes after the inner message are
    dropped. Anything else, including a second envelope inside the first,
    is kept unchanged.

    The steps are separate projections, so each costly part (the regular
    expression, the varint sum, the inner slice) is computed once per row
    and the generated code stays small.
    """
    p = F.col(payload)
    out = df.withColumn("_env_hex", _varint_hex(p))
    out = out.withColumn("_env_n", (F.length("_env_hex") / 2).cast("int"))
    out = out.withColumn("_env_len", _varint_length(F.col("_env_hex"), F.col("_env_n")))
    fits = (F.col("_env_n") > 0) & (F.col("_env_len") >= 2) & (F.col("_env_n") + 1 + F.col("_env_len") <= F.length(p))
    out = out.withColumn("_env_inner", F.when(fits, F.substring(p, F.col("_env_n") + 2,
                                                                   F.col("_env_len").cast("int"))))
    ok = F.coalesce(is_known_type("_env_inner"), F.lit(False))
    out = out.withColumn(flag, ok).withColumn(msg, F.when(F.col(flag), F.col("_env_inner")).otherwise(p))
    return out.drop("_env_hex", "_env_n", "_env_len", "_env_inner")


def prefix_width(n: Column | str) -> Column:
    """Bytes taken by the big-endian length prefix of a frame of ``n`` bytes."""
    n = _col(n)
    return (F.when(n <= 252, 1).when(n <= 65535, 3)
            .when(n <= 4294967295, 5).otherwise(9))


def length_prefix(n: Column | str) -> Column:
    """The length prefix itself: one byte up to 252, else FD, FE or FF and 2, 4 or 8 bytes."""
    n = _col(n)
    h = F.hex(n)
    return F.unhex(F.when(n <= 252, F.lpad(h, 2, "0"))
                   .when(n <= 65535, F.concat(F.lit("FD"), F.lpad(h, 4, "0")))
                   .when(n <= 4294967295, F.concat(F.lit("FE"), F.lpad(h, 8, "0")))
                   .otherwise(F.concat(F.lit("FF"), F.lpad(h, 16, "0"))))


def frame_bytes(msg: Column | str) -> Column:
    """Bytes a message takes in an archive file: prefix plus body."""
    n = F.length(_col(msg)).cast("long")
    return prefix_width(n) + n
