"""Manifest registration and publishing: written results and re-runs."""

import bz2
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from msglake import tables
from msglake.operators import catalog as C
from msglake.operators import registration as R
from msglake.plans import catalog as PC
from msglake.plans import operations as PO
from msglake.plans import registration as J

from conftest import assert_same, duck, spark_rows


def test_merge_is_an_upsert_and_rerun_changes_nothing(spark, root, tmp_path):
    first = J.merge_manifest_entries(spark, root, dest=str(tmp_path / "a"))
    manifest = J.current_manifest(spark, root)
    plan = PC.plan_registration(spark, root)
    rows = {r.path: r for r in first.collect()}
    assert len(rows) == first.count()
    for r in manifest.collect():
        assert rows[r.path].url == r.url and rows[r.path].source == "existing"
    for r in plan.collect():
        assert r.path in rows
    added = [r for r in rows.values() if r.source == "added"]
    assert added, "the plan adds year paths"
    again = R.merge_manifest(first.select("path", "url"), plan.select("path", "url"))
    assert spark_rows(again.select("path", "url"))[1] == spark_rows(first.select("path", "url"))[1]


def test_register_missing_objects(spark, root, tmp_path):
    out = J.register_missing_objects(spark, root, dest=str(tmp_path / "a")).collect()
    plan = PC.plan_registration(spark, root).collect()
    assert sorted(r.name for r in out) == sorted(r.name for r in plan)
    assert all(r.ok and r.error is None for r in out)
    merged = spark.read.parquet(str(tmp_path / "a" / "manifest"))
    assert merged.count() == merged.select("path").distinct().count()


def test_register_requested_objects(spark, root, tmp_path):
    out = J.register_requested_objects(spark, root, dest=str(tmp_path / "a")).collect()
    resolved = {r.request_id: r for r in PC.resolve_requested_names(spark, root).collect()}
    assert {r.request_id for r in out} == set(resolved)
    for r in out:
        assert r.found == resolved[r.request_id].found
        if r.found:
            assert r.registered and r.path is not None
        else:
            assert r.path is None and r.registered is None
    merged = spark.read.parquet(str(tmp_path / "a" / "manifest"))
    assert merged.count() == merged.select("path").distinct().count()


@pytest.fixture(scope="module")
def broken_root(root, tmp_path_factory):
    """A copy of the tables where one pending plain file has lost its content (made up for the test)."""
    folder = tmp_path_factory.mktemp("broken")
    for name in tables.TABLES:
        shutil.copy(tables.table_path(root, name), folder / f"{name}.parquet")
    t = pq.read_table(tables.table_path(root, "archive_files")).to_pylist()
    victim = next(r for r in t if not r["is_symlink"] and r["path"].endswith(".gsp") and "/annex/daily/gossip-" in r["path"])
    victim["content"] = None
    schema = pq.read_schema(tables.table_path(root, "archive_files"))
    os.remove(folder / "archive_files.parquet")
    pq.write_table(pa.Table.from_pylist(t, schema=schema), folder / "archive_files.parquet")
    return str(folder), victim["path"]


def test_publish_continues_past_a_failed_file(spark, broken_root, tmp_path):
    folder, victim = broken_root
    out = {r.path: r for r in J.publish_pending_archives(spark, folder, dest=str(tmp_path / "p")).collect()}
    pending = {r.path: r for r in PO.pending_uploads(spark, folder).collect()}
    assert set(out) == set(pending)
    assert out[victim].ok is False and out[victim].error
    good = [r for p, r in out.items() if p != victim]
    assert good and all(r.ok and r.error is None for r in good)
    store = {r.name: bytes(r.content) for r in spark.read.parquet(str(tmp_path / "p" / "store")).collect()}
    originals = {r["path"]: r["content"] for r in pq.read_table(f"{folder}/archive_files.parquet").to_pylist()}
    for r in good:
        data = store[r.target]
        if pending[r.path].needs_compression:
            assert r.target.endswith(".gsp.bz2") and bz2.decompress(data) == originals[r.path]
        else:
            assert data == originals[r.path]
    manifest = {r.path for r in spark.read.parquet(str(tmp_path / "p" / "manifest")).collect()}
    assert {r.target for r in good} <= manifest
    runs = spark.read.parquet(str(tmp_path / "p" / "runs")).collect()
    assert sum(r.failed for r in runs) == 1 and any(victim.split("/")[-1] + ".bz2" in r.failed_names for r in runs)


def test_publish_dry_run_writes_nothing(spark, root, tmp_path):
    dest = tmp_path / "dry"
    out = J.publish_pending_archives(spark, root, dest=str(dest), dry_run=True).collect()
    assert out and all(r.ok is None and r.error is None for r in out)
    assert not dest.exists()


def test_requests_not_found_are_warned(spark, root, tmp_path, caplog):
    import logging
    with caplog.at_level(logging.WARNING, logger="msglake.registration"):
        out = J.register_requested_objects(spark, root, dest=str(tmp_path / "w")).collect()
    missing = [r for r in out if not r.found]
    if missing:
        assert any("not found" in rec.message for rec in caplog.records)
    else:
        assert not caplog.records


def test_reruns_add_nothing_to_one_manifest(spark, root, tmp_path):
    for job in (J.merge_manifest_entries, J.register_missing_objects, J.register_requested_objects):
        dest = str(tmp_path / job.__name__)
        first = job(spark, root, dest=dest).count()
        before = spark.read.parquet(f"{dest}/manifest").count()
        assert job(spark, root, dest=dest).count() == first
        after = spark.read.parquet(f"{dest}/manifest")
        assert after.count() == before == after.select("path").distinct().count()


def test_second_publish_takes_only_failed_files(spark, broken_root, tmp_path):
    folder, victim = broken_root
    dest = str(tmp_path / "kept")
    J.publish_pending_archives(spark, folder, dest=dest)
    assert [r.path for r in J.publish_pending_archives(spark, folder, dest=dest).collect()] == [victim]
    attempts = spark.read.parquet(f"{dest}/upload_attempts")
    assert attempts.count() == attempts.select("attempt_id").distinct().count()
    runs = spark.read.parquet(f"{dest}/runs")
    assert {r.run_id for r in runs.collect()} == {r.run_id for r in attempts.collect()}
    assert dict(runs.dtypes)["run_id"] == "bigint"


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_repaired_manifest(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    assert_same(J.repair_manifest(spark, folder, str(tmp_path)), duck(folder), J.REPAIR_MANIFEST_SQL)
    repairs = spark.read.parquet(f"{tmp_path}/repairs")
    kept = repairs.where("state in ('kept', 'added')").select("path")
    assert C.sync_status(PC.store_listing(spark, folder), kept).first().orphaned == 0
    assert repairs.where("(url is null) = (state in ('kept', 'added'))").isEmpty()
    again = J.repair_manifest(spark, folder, str(tmp_path))
    assert {r.state for r in again.collect()} == {"kept"} and again.count() == kept.count()
    assert spark.read.parquet(f"{tmp_path}/repairs").count() == repairs.count()
