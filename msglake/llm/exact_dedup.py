"""Exact deduplication of texts, with frequent ones taken out of the shuffle.

Misra-Gries counters, kept per partition and added up, name every digest that
may hold more than a fixed share of the rows. Those are counted exactly, and
the frequent ones, at most one per share, are broadcast, so their rows are
decided where they are read. All other digests meet in an ordinary shuffle, in
groups no larger than that share.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.llm.text import SPACES, documents

# What exact_dedup returns over the documents table.
EXACT_DEDUP_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM d
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256))


def frequent_candidates(digests: DataFrame, shares: int) -> DataFrame:
    """Every ``digest`` in more than one ``shares``-th of the rows, and at most ``2 * shares`` in all.

    A partition keeps ``2 * shares`` Misra-Gries counters, so a counter falls
    short of the true count by less than 1 / (2 * shares) of its rows. Summed
    over partitions, a frequent digest keeps more than half of its threshold.
    """
    most = 2 * shares

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch["digest"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > most:
                counts = counts - counts.nlargest(most + 1).iloc[-1]
                counts = counts[counts > 0]
        # One row without a digest carries the partition's number of rows.
        yield pd.DataFrame({"digest": [None, *counts.index], "n": [rows, *counts.to_numpy()]})

    sums = (digests.select("digest").mapInPandas(summarise, "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n")))
    total = sums.where("digest is null").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    return (sums.where("digest is not null").join(total, F.col("n") * most > F.col("total"))
            .select("digest"))


def find_copies(docs: DataFrame, shares: int = 1_000) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the row that stays for its text.

    Returns doc_id, keep_id (the smallest doc_id with an equal text),
    group_size, kept and text_sha256. Texts are equal if they are the same
    after each run of white space becomes one space; null counts as an empty
    text. Several rows with the smallest doc_id of a group are all ``kept``;
    a null doc_id stays only where its group has no other id.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    counted = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    candidates = F.broadcast(frequent_candidates(digests, shares))  # at most 2 * shares rows
    most = digests.count() / shares
    frequent = digests.join(candidates, "digest").groupBy("digest").agg(*counted).where(F.col("group_size") > most).checkpoint()
    hot = F.broadcast(frequent)
    rest = digests.join(hot, "digest", "left_anti")
    decided = digests.join(hot, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*counted), "digest"))
    return decided.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text, over all documents, dropped ones included."""
    return find_copies(documents(spark, folder))
