"""Display and parsing columns used by reports and listings.

Built-in expressions only. Rounding follows the reports' rule of ties to
even on the exact quotient: sizes are divided by powers of two, so the double
quotient is exact and ``bround`` rounds it half-even before formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KIB = 1024
MIB = 1024 ** 2
GIB = 1024 ** 3

# Units accepted by the manifest tool's size text, upper case, with their factor.
SIZE_UNITS = {"B": 1, "KB": KIB, "MB": MIB, "GB": GIB, "TB": 1024 ** 4}

# Archive file names: a prefix, a dash, the UTC minute the bucket starts.
ARCHIVE_PREFIX = "gossip-"
ARCHIVE_SUFFIX = ".gsp"
COMPRESSED_SUFFIX = ".bz2"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_size(size: Column | str, gb_decimals: int = 1) -> Column:
    """``N B`` below 1 KiB, then KB and MB with one decimal, GB with ``gb_decimals``."""
    s = _col(size).cast("long")
    d = s.cast("double")
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s < KIB, F.format_string("%d B", s))
            .when(s < MIB, F.format_string("%.1f KB", F.bround(d / KIB, 1)))
            .when(s < GIB, F.format_string("%.1f MB", F.bround(d / MIB, 1)))
            .otherwise(F.format_string(f"%.{gb_decimals}f GB", F.bround(d / GIB, gb_decimals))))


def size_from_text(text: Column | str) -> Column:
    """Bytes from text like ``498.1 KB``; 0 when it cannot be read.

    Exactly two white-space separated parts are needed, the first a finite
    number. Units compare in upper case; an unknown unit multiplies by 1.
    The product is truncated toward zero; one too large for a long is null.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    parts = F.split(t, r"\s+")
    number = F.get(parts, 0)
    value = F.when(number.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), number.try_cast("double"))
    unit = F.upper(F.get(parts, 1))
    factor = F.lit(1.0)
    for name, mult in SIZE_UNITS.items():
        factor = F.when(unit == name, float(mult)).otherwise(factor)
    product = value * factor
    ok = (F.size(parts) == 2) & value.isNotNull()
    return (F.when(ok & (F.abs(product) >= 9.2e18), F.lit(None).cast("long"))
            .when(ok, product.cast("long")).otherwise(F.lit(0).cast("long")))


def duration_text(seconds: Column | str) -> Column:
    """``Ns`` below a minute, ``Nm Ns`` below an hour, else ``Nh Nm``."""
    s = F.floor(_col(seconds)).cast("long")
    return (F.when(s < 60, F.format_string("%ds", s))
            .when(s < 3600, F.format_string("%dm %ds", F.floor(s / 60), s % 60))
            .otherwise(F.format_string("%dh %dm", F.floor(s / 3600), F.floor((s % 3600) / 60))))


def age_since(ts: Column | str, as_of: Column) -> Column:
    """The truncated age of a time: ``Ns``, ``Nm``, ``Nh`` or ``Nd ago``; ``Never`` when null."""
    t = _col(ts)
    secs = (F.unix_micros(as_of) - F.unix_micros(t)) / 1_000_000
    age = (F.when(secs < 60, F.format_string("%ds ago", F.floor(secs)))
           .when(secs < 3600, F.format_string("%dm ago", F.floor(secs / 60)))
           .when(secs < 86400, F.format_string("%dh ago", F.floor(secs / 3600)))
           .otherwise(F.format_string("%dd ago", F.floor(secs / 86400))))
    return F.when(t.isNull(), F.lit("Never")).otherwise(age)


def age_text(when_text: Column | str, as_of: Column) -> Column:
    """``Never`` for no text, ``Unknown`` for text that is no time, else its age as ``age_since``."""
    w = _col(when_text)
    ts = F.try_to_timestamp(w)
    return (F.when(w.isNull() | (w == ""), F.lit("Never"))
            .when(ts.isNull(), F.lit("Unknown")).otherwise(age_since(ts, as_of)))


def basename(path: Column | str) -> Column:
    """The part after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def first_segment(path: Column | str) -> Column:
    """The part before the first ``/`` (the site of an archive path)."""
    return F.substring_index(_col(path), "/", 1)


def dirname(path: Column | str) -> Column:
    """Everything before the last ``/``; empty when there is none."""
    p = _col(path)
    tail = F.substring_index(p, "/", -1)
    return F.when(F.instr(p, "/") > 0,
                  F.substring(p, F.lit(1), F.length(p) - F.length(tail) - 1)).otherwise(F.lit(""))


def year_layout_path(name: Column | str) -> Column:
    """``<folder>/YYYY/<file>`` when the file name holds ``gossip-`` and four digits, else the name."""
    n = _col(name)
    file = basename(n)
    year = F.regexp_extract(file, r"gossip-(\d{4})", 1)
    folder = dirname(n)
    with_folder = F.when(F.instr(n, "/") > 0, F.concat(folder, F.lit("/"))).otherwise(F.lit(""))
    return F.when(year != "", F.concat(with_folder, year, F.lit("/"), file)).otherwise(n)


def archive_name(bucket_start: Column | str) -> Column:
    """``gossip-YYYYMMDDHHMM.gsp`` for a bucket's UTC start."""
    return F.concat(F.lit(ARCHIVE_PREFIX), F.date_format(_col(bucket_start), "yyyyMMddHHmm"),
                    F.lit(ARCHIVE_SUFFIX))


def display_minute(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM`` in the session time zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm")
