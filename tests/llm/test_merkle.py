"""The hash-tree manifest against a plain version that builds every tree whole."""

import hashlib

import pytest
from pyspark.sql import functions as F

from msglake.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([digest(*rows[-1][i:i + 2]) for i in range(0, len(rows[-1]), 2)])
    return rows


def others(rows, at):
    """The other child at each level, and whether it stands on the left."""
    for level in rows[:-1]:
        other = at ^ 1
        yield (level[other] if other < len(level) else None), other < at
        at >>= 1


def expected(leaves):
    groups = {}
    for group, key, leaf, claim in leaves:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf, key, claim))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf[2] for leaf in sorted(groups[g])]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    for place, g in enumerate(names):
        for i, (_, _, leaf, key, claim) in enumerate(sorted(groups[g])):
            path, folded = [*others(trees[g], i), *others(top, place)], claim
            for other, left in path:
                folded = digest(other, folded) if other and left else digest(folded, other or "")
            yield (key, leaf, trees[g][-1][0], top[-1][0], digest(*(o for o, _ in path if o)), folded, folded == top[-1][0])


@pytest.mark.parametrize("bits", [1, 10])
def test_proofs(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(merkle, "_BITS", bits)  # small records make deep trees of few rows
    sizes = {"b": 11, None: 3, "": 1, "é": 2, "a": 4, "z" * 300: 1}
    rows = [(g, i if i else None, f"{g}:{i}") for g, n in sizes.items() for i in range(n)] + [("b", 3, "b:3"), ("b", 3, "x")]
    frame = spark.createDataFrame(rows, "group string, id long, text string").repartition(3)
    leaf = merkle.content_digest(F.col("id"), F.col("text"))
    claim = F.when(F.col("id") == 2, merkle.content_digest(F.col("text"))).otherwise(leaf)
    leaves = frame.select("group", "id", leaf.alias("leaf"), claim.alias("claim"))
    merkle.write_manifest(leaves, str(tmp_path / "m"))
    found = [tuple(r) for r in merkle.prove(spark, str(tmp_path / "m"), "claim").collect()]
    want = list(expected([tuple(r) for r in leaves.collect()]))
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r[0] for r in found if not r[-1]} == {2}
    if bits == 10:
        honest = merkle.prove(spark, str(tmp_path / "m"))
        assert honest.where("not verified").count() == 0 and honest.count() == len(rows)


def test_digest_of_values(spark):
    row = spark.createDataFrame([(7, None, "é\n")], "a int, b string, c string")
    found = row.select(merkle.content_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert found == hashlib.sha256(b"1:7-3:\xc3\xa9\n").hexdigest()


def test_empty_table(spark, tmp_path):
    leaves = spark.createDataFrame([], "group string, id long, leaf string")
    merkle.write_manifest(leaves, str(tmp_path / "m"))
    assert merkle.prove(spark, str(tmp_path / "m")).collect() == []
