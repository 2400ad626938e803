"""Dense positions in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order, each partition numbers its
own rows, and a prefix sum over the per-partition counts (one row per
partition, so its size is bounded by the partition count) shifts the local
numbers into global ones.

The numbered rows are read twice (for the counts and for the result), and
range bounds come from a sample whose rows depend on the upstream layout, so
the numbered rows are checkpointed once to the session's checkpoint folder:
both reads then see the same partitions, and a lost executor re-reads the
checkpoint instead of renumbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglake.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order`` (which must be total)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part", "left")
    pos = F.lit(start) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1
    return out.withColumn(name, pos.cast("long")).drop("_mid", "_part", "_local", "_offset")


def top_with_position(df: DataFrame, order: list[Column], limit: int | None,
                      name: str = "position") -> DataFrame:
    """Positions 1..limit of ``order``; all rows when ``limit`` is None, none when 0."""
    if limit is None:
        return with_position(df, order, name)
    if limit <= 0:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    top = df.orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this window, so one task is enough.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
