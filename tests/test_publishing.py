"""The uploader stream: each file published once, whatever fails, restarts or is replayed. The files are made up."""

import bz2

import pytest
from pyspark.sql import functions as F

from msglake.operators.uploads import pending_files
from msglake.plans import streams as J
from msglake.streaming import publishing as PB

from conftest import assert_same, duck

SCHEMA = "path string, size long, modified timestamp, is_symlink boolean, content binary"
URL = "https://store.invalid/"
TRACKED = "cx1/daily/gossip-202602010100.gsp.bz2"


def name(hour, site="cx1", end=""):
    return f"{site}/annex/daily/gossip-2026020101{hour:02d}.gsp{end}"


def arrive(spark, folder, *files):
    """One more Parquet file in ``folder``; content None is an unreadable file."""
    rows = [(path, len(content or b""), None, False, content) for path, content in files]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, folder, out, tracked):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    PB.publish_stream(stream, tracked, out, URL).awaitTermination()
    files = spark.read.schema(SCHEMA).parquet(folder).dropDuplicates(["path"])
    return {r["path"]: tuple(r)[1:] for r in PB.publishing_state(files, out).collect()}, files


@pytest.fixture
def tracked(spark):
    return spark.createDataFrame([(TRACKED,), ("other/file",)], "path string")


def stored(spark, out):
    objects = PB.published_objects(spark, out).collect()
    assert len(objects) == len({o["name"] for o in objects})
    return {o["name"]: bytes(o["content"]) for o in objects}


def test_cycles_restarts_and_retries(spark, tmp_path, tracked):
    folder, out = str(tmp_path / "files"), str(tmp_path / "out")
    packed = bz2.compress(b"two")
    arrive(spark, folder, (name(0), b"one"), (name(1, end=".bz2"), packed), ("cx1/temp/gossip-202602010102.gsp", b"open"))
    arrive(spark, folder, (name(2), None), (name(3, "cx2"), b"three"))
    state, files = run(spark, folder, out, tracked)
    assert state[name(2)][1] is False and "unreadable" in state[name(2)][3]
    assert {p for p, s in state.items() if s[1]} == {name(0), name(1, end=".bz2"), name(3, "cx2")}
    left = pending_files(PB.link_published(files, out)).select("path").collect()
    assert [r["path"] for r in left] == [name(2)]

    arrive(spark, folder, (name(4), b"four"))  # arrives while the uploader is down
    arrive(spark, folder, (name(2), b"at last"))
    state, _ = run(spark, folder, out, tracked)
    assert all(s[1] and s[3] is None for s in state.values()) and len(state) == 5
    assert [p for p, s in state.items() if s[2]] == [name(0)]  # its target was tracked before
    store = stored(spark, out)
    assert bz2.decompress(store["cx1/daily/gossip-202602010102.gsp.bz2"]) == b"at last"
    assert store["cx1/daily/gossip-202602010101.gsp.bz2"] == packed and len(store) == 5

    written = spark.read.parquet(f"{out}/{PB.OBJECTS}").where("ok")
    before = written.count()
    assert run(spark, folder, out, tracked)[0] == state
    assert spark.read.parquet(f"{out}/{PB.OBJECTS}").where("ok").count() == before == 5
    manifest = [r["path"] for r in spark.read.parquet(f"{out}/{PB.MANIFEST}").collect()]
    assert len(manifest) == len(set(manifest)) == 6
    runs = spark.read.parquet(f"{out}/{PB.RUNS}").agg(F.sum("succeeded"), F.sum("failed")).first()
    assert runs[0] == 5 and runs[1] >= 1


def test_replayed_cycles_in_any_order(spark, tmp_path, tracked):
    out = str(tmp_path / "out")
    first = spark.createDataFrame([(name(0), 3, None, False, b"one"), (name(1), 0, None, False, None)], SCHEMA)
    second = spark.createDataFrame([(name(1), 3, None, False, b"two"), (name(2), 3, None, False, b"six")], SCHEMA)
    PB.start_manifest(tracked, out)
    PB.publish_cycle(first, "000000000000", out, URL)
    PB.retry_failed(spark, out, URL)                    # the uploader stopped before the cycle was recorded
    PB.publish_cycle(first, "000000000000", out, URL)   # so the cycle is replayed
    PB.publish_cycle(second, "000000000001", out, URL)
    PB.publish_cycle(second, "000000000001", out, URL)
    published = spark.read.parquet(f"{out}/{PB.OBJECTS}").where("ok").groupBy("path").count().collect()
    assert {r["path"]: r["count"] for r in published} == {name(0): 1, name(1): 1, name(2): 1}
    assert len(stored(spark, out)) == 3
    manifest = spark.read.parquet(f"{out}/{PB.MANIFEST}")
    assert manifest.count() == manifest.select("path").distinct().count() == 4


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_job_equals_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(J.publish_continuously(spark, folder), duck(folder), J.PUBLISH_CONTINUOUSLY_SQL)
