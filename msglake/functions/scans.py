"""Ordered scans within a key that do not put a whole key into one task.

A window partitioned by a key sends all of that key's rows to one task, so a
key holding a third of the data holds up the job. These scans cut each key
into blocks of consecutive order values (``order // block``), scan inside a
block with an ordinary window, summarise each block in one row, scan those
summaries (a table ``block`` times smaller), and join the carried value back.
Every step is a built-in expression, window or partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per block. Blocks are ranges of the order column (a sequence
# number), so a hot key is split into about (its range / BLOCK) pieces.
DEFAULT_BLOCK = 1 << 16


def last_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                block: int = DEFAULT_BLOCK, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` before each row (in ``order``) within ``keys``.

    With ``inclusive`` the row's own value counts. ``order`` must be a
    unique, non-null integer within each key.
    """
    blk = "_blk"
    staged = df.withColumn(blk, F.floor(F.col(order) / block))
    upper = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    local = staged.withColumn("_local", F.last(value, ignorenulls=True).over(w_local))
    per_block = (staged.groupBy(*keys, blk)
                 .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_blk_last")))
    w_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, blk, F.last("_blk_last", ignorenulls=True).over(w_blocks).alias("_carried"))
    joined = local.join(carried, [*keys, blk], "left")
    return joined.withColumn(out, F.coalesce("_local", "_carried")).drop(blk, "_local", "_carried")


def running_sums(df: DataFrame, keys: list[str], order: str, values: dict[str, Column],
                 block=DEFAULT_BLOCK) -> DataFrame:
    """Add one running total per entry of ``values`` (name to column), over rows up to this one.

    ``order`` must be unique within each key; ``block`` is in its units.
    """
    blk = "_blk"
    staged = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    for name, col in values.items():
        staged = staged.withColumn(f"_v_{name}", col)
    w_local = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged
    for name in values:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(w_local))
    per_block = staged.groupBy(*keys, blk).agg(*[F.sum(f"_v_{n}").alias(f"_b_{n}") for n in values])
    w_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, blk, *[F.sum(f"_b_{n}").over(w_blocks).alias(f"_c_{n}") for n in values])
    joined = local.join(carried, [*keys, blk], "left")
    for name in values:
        joined = joined.withColumn(name, F.coalesce(f"_l_{name}", F.lit(0)) + F.coalesce(f"_c_{name}", F.lit(0)))
    drop = [blk] + [f"_{k}_{n}" for n in values for k in ("v", "l", "c")]
    return joined.drop(*drop)


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to and including this one, within ``keys``."""
    return running_sums(df, keys, order, {out: F.col(value)}, block)
