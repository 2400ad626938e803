"""Writing job outputs as Parquet tables in a run folder.

A job that must leave data behind writes it once, reads it back, and derives
its report from what was written, so the report describes the stored result
and the lineage ends at the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store Spark reads it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` to the table at ``path``; of what is there, only partitions that ``df`` has rows for are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``<folder>/<name>`` and return the table as read back."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
