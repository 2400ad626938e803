"""A manifest of a data set that proves, for any single row, that it is unchanged.

Rows are leaves of hash trees, one tree for each group, and the groups' roots are
the leaves of one more tree. A parent is the digest of its two children (an odd
last one has a single child). The manifest stores records that lead from a digest
to the 1,024 digests ten levels below it, so a billion leaves lie three records
deep. To prove leaves, requests start at the root and follow the digits of a
leaf's rank from record to record, collecting the children not taken on the way;
that path, reversed, leads from the leaf back to the root. Leaves with the same
leading digits travel as one request.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.functions.ordering import with_position

_BITS = 10  # levels of a tree within one record
_RECORD = "tree string, size long, rank long, digest string, children array<string>"
_REQUEST = "tree string, size long, rank long, digest string, top string, path array<string>"
# A step of a path: on which side the other child stands, if there is one, and its digest.
_LEFT, _RIGHT, _ALONE = "<", ">", "="


def content_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of the columns' values, each as ``bytes:value``, or ``-`` if null, joined."""
    parts = []
    for column in columns:
        value = column.cast("string").cast("binary")
        size = F.concat(F.octet_length(value).cast("string"), F.lit(":")).cast("binary")
        parts.append(F.coalesce(F.concat(size, value), F.lit("-").cast("binary")))
    return F.sha2(F.concat(*parts), 256)


def _digest(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _height(size: int, level: int) -> int:
    """Levels that a record of ``level`` spans in a tree of ``size`` leaves."""
    return min(_BITS, max(0, (int(size) - 1).bit_length() - _BITS * level))


def _rows_up(children: list[str], height: int) -> list[list[str]]:
    """The children and every row of nodes above them, up to the single digest of the record."""
    rows = [list(children)]
    for _ in range(height):
        below = rows[-1]
        rows.append([_digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return rows


def _steps_down(rows: list[list[str]], child: int) -> Iterator[str]:
    """The children not taken from a record's digest down to one of its children."""
    for level in range(len(rows) - 2, -1, -1):
        taken, row = child >> level, rows[level]
        other = taken ^ 1
        yield _ALONE if other >= len(row) else (_LEFT if other < taken else _RIGHT) + row[other]


def fold_path(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its path from the root lead to."""
    for step in reversed(path):
        side, other = step[0], step[1:]
        leaf = _digest(other, leaf) if side == _LEFT else _digest(leaf, other) if side == _RIGHT else _digest(leaf)
    return leaf


def _levels(nodes: DataFrame) -> int:
    """Records on top of each other in the largest tree."""
    most = nodes.agg(F.max("size")).first()[0] or 1
    return max(1, -(-(most - 1).bit_length() // _BITS))


def _record(level: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A function that makes one record of ``level`` from its run of children."""

    def record(key: tuple, run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("rank")
        children, size = run["digest"].tolist(), run["size"].iloc[0]
        return pd.DataFrame({"tree": [key[0]], "size": [size], "rank": [key[1]],
                             "digest": [_rows_up(children, _height(size, level))[-1][0]], "children": [children]})

    return record


def _write_trees(nodes: DataFrame, folder: str) -> DataFrame:
    """Write the records of all trees of ``nodes`` (tree, size, rank, digest); return the trees' top records."""
    tops = None
    for level in range(_levels(nodes)):
        records = nodes.groupBy("tree", F.shiftright("rank", _BITS).alias("run")).applyInPandas(_record(level), _RECORD)
        records.write.parquet(f"{folder}/{level}")
        written = nodes.sparkSession.read.schema(_RECORD).parquet(f"{folder}/{level}")
        done = F.col("size") <= 1 << _BITS * (level + 1)
        finished = written.where(done if level == 0 else done & (F.col("size") > 1 << _BITS * level))
        tops = finished if tops is None else tops.unionByName(finished)
        nodes = written.where(~done).drop("children")
    return tops.select("tree", "size", "digest")


def _follow(requests: DataFrame, folder: str, levels: int) -> DataFrame:
    """Send requests (tree, size, digest, top, path) from the trees' roots down to their lowest records."""
    waiting, here = requests.withColumn("rank", F.lit(0).cast("long")), None
    for level in range(levels - 1, -1, -1):
        starts = F.col("size") > 1 << _BITS * level if level else F.lit(True)
        arriving = waiting.where(starts)
        waiting = waiting.where(~starts)
        here = arriving if here is None else here.unionByName(arriving)
        if level:
            here = _next_records(here, folder, level)
    return here


def _next_records(requests: DataFrame, folder: str, level: int) -> DataFrame:
    """One request for each child of the requested records, its path grown by the children not taken."""

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                rows = _rows_up(r.children, _height(r.size, level))
                yield pd.DataFrame({"tree": r.tree, "size": r.size, "digest": list(r.children), "top": r.top,
                                    "rank": [(r.rank << _BITS) + i for i in range(len(r.children))],
                                    "path": [[*r.path, *_steps_down(rows, i)] for i in range(len(r.children))]})

    return _with_children(requests, folder, level).mapInPandas(descend, _REQUEST)


def _with_children(requests: DataFrame, folder: str, level: int) -> DataFrame:
    """Look the requested digests up among the stored records of ``level``; equal records are one."""
    stored = requests.sparkSession.read.schema(_RECORD).parquet(f"{folder}/{level}")
    return requests.join(stored.select("digest", "children").dropDuplicates(["digest"]), "digest").select(
        "tree", "size", "rank", "digest", "top", "path", "children")


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the manifest of ``leaves`` (group, id, leaf) to ``folder``.

    Leaves stand in order of ``id`` within their group, groups in bytewise order
    of their names; null comes first in both, and rows with the same id stand in
    order of their digests. Columns beside the three are kept with the leaves.
    An empty table makes an empty manifest.
    """
    # A null group sorts before all names, the empty one included.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")))
    placed = with_position(named.drop("group").checkpoint(), [F.col("tree"), F.col("id"), F.col("leaf")])
    trees = placed.groupBy("tree").agg(F.count("*").alias("size"), F.min("position").alias("first"))
    (placed.join(trees, "tree").withColumn("rank", F.col("position") - F.col("first")).drop("position", "first")
     .write.parquet(f"{folder}/leaves"))
    nodes = leaves.sparkSession.read.parquet(f"{folder}/leaves").select("tree", "size", "rank", F.col("leaf").alias("digest"))
    tops = _write_trees(nodes, f"{folder}/groups")
    tops.write.parquet(f"{folder}/tops")
    tops = leaves.sparkSession.read.parquet(f"{folder}/tops")
    roots = with_position(tops.select(F.col("tree").alias("group"), "digest"), [F.col("group")])
    roots.select(F.lit("").alias("tree"), F.lit(roots.count()).cast("long").alias("size"), (F.col("position") - 1).alias("rank"),
                 "digest", "group").write.parquet(f"{folder}/roots")
    roots = leaves.sparkSession.read.parquet(f"{folder}/roots")
    _write_trees(roots.drop("group"), f"{folder}/root").write.parquet(f"{folder}/root/top")


def prove(spark: SparkSession, folder: str, claims: str = "leaf") -> DataFrame:
    """Prove every leaf of the manifest in ``folder``, or the digests that its column ``claims`` presents instead.

    Returns id, leaf, subroot (its group's root), root, proof_sha256 (digest of the
    other children from the leaf up), folded_root (what the claim and those
    children lead to) and verified (whether that is the root).
    """
    root = spark.read.parquet(f"{folder}/root/top")
    roots, tops = spark.read.parquet(f"{folder}/roots"), spark.read.parquet(f"{folder}/tops")
    start = root.select("tree", "size", "digest", F.col("digest").alias("top"), F.array().cast("array<string>").alias("path"))
    found = _next_records(_follow(start, f"{folder}/root", _levels(root)), f"{folder}/root", 0)
    groups = (found.select("rank", "top", "path").join(roots.select("rank", F.col("group").alias("tree")), "rank")
              .join(tops, "tree").select("tree", "size", "digest", F.concat("digest", "top").alias("top"), "path"))
    lowest = _with_children(_follow(groups, f"{folder}/groups", _levels(tops)), f"{folder}/groups", 0)

    leaves = spark.read.parquet(f"{folder}/leaves")
    kind = dict(leaves.dtypes)["id"]
    requests = leaves.select("tree", F.shiftright("rank", _BITS).alias("run"), "rank", F.col("id").cast("string"), "leaf",
                             F.col(claims).alias("claim"))

    def finish(requests: pd.DataFrame, record: pd.DataFrame) -> pd.DataFrame:
        found = record.iloc[0]
        rows = _rows_up(found["children"], _height(found["size"], 0))
        subroot, root = found["top"][:64], found["top"][64:]
        paths = [[*found["path"], *_steps_down(rows, rank & (1 << _BITS) - 1)] for rank in requests["rank"]]
        folded = [fold_path(claim, path) for claim, path in zip(requests["claim"], paths)]
        return pd.DataFrame({
            "id": requests["id"], "leaf": requests["leaf"], "subroot": subroot, "root": root,
            "proof_sha256": [_digest(*(step[1:] for step in reversed(path))) for path in paths],
            "folded_root": folded, "verified": [end == root for end in folded]})

    proofs = (requests.groupBy("tree", "run").cogroup(lowest.withColumnRenamed("rank", "run").groupBy("tree", "run"))
              .applyInPandas(finish, "id string, leaf string, subroot string, root string, proof_sha256 string, "
                                     "folded_root string, verified boolean"))
    return proofs.withColumn("id", F.col("id").cast(kind))
