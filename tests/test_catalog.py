"""Catalog jobs against their SQL statements, on the regular and the odd tables."""

import pytest

from msglake.plans import catalog as J

from conftest import assert_same, duck

CASES = [
    (J.list_store_objects, J.LIST_STORE_OBJECTS_SQL),
    (J.parse_manifest_lines, J.PARSE_MANIFEST_LINES_SQL),
    (J.describe_objects, J.DESCRIBE_OBJECTS_SQL),
    (J.year_layout_paths, J.YEAR_LAYOUT_PATHS_SQL),
    (J.flag_tracked_objects, J.FLAG_TRACKED_OBJECTS_SQL),
    (J.reconcile_store_manifest, J.RECONCILE_STORE_MANIFEST_SQL),
    (J.store_sync_status, J.STORE_SYNC_STATUS_SQL),
    (J.sync_status_by_filename, J.SYNC_STATUS_BY_FILENAME_SQL),
    (J.list_missing_objects, J.LIST_MISSING_OBJECTS_SQL),
    (J.latest_store_objects, J.LATEST_STORE_OBJECTS_SQL),
    (J.store_files_view, J.STORE_FILES_VIEW_SQL),
    (J.plan_registration, J.PLAN_REGISTRATION_SQL),
    (J.resolve_requested_names, J.RESOLVE_REQUESTED_NAMES_SQL),
    (J.annex_storage_stats, J.ANNEX_STORAGE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_filename_matching(spark, root):
    """Matching by site and file name: year paths count as tracked, and the sync counts agree."""
    from msglake.operators import catalog as C
    listing, paths = J.store_listing(spark, root), J.manifest_paths(spark, root)
    flagged = {r.name: r.is_tracked for r in C.flag_tracked(listing, paths, match="filename").collect()}
    exact = {r.name: r.is_tracked for r in C.flag_tracked(listing, paths).collect()}
    assert all(flagged[n] for n, t in exact.items() if t)
    status = C.sync_status_by_filename(listing, paths).first()
    assert sum(flagged.values()) == status.synced
    missing = C.missing_objects(listing, paths, match="filename").count()
    assert missing == status.missing
    sides = {}
    for r in C.reconcile_sets(listing, paths, match="filename").collect():
        sides[r.side] = sides.get(r.side, 0) + 1
    assert sides.get("manifest_only", 0) == status.orphaned
    year_only = [n for n in flagged if flagged[n] and not exact[n]]
    assert year_only, "some objects are tracked only under their year path"
    with pytest.raises(ValueError):
        C.flag_tracked(listing, paths, match="nope")


def test_unreadable_manifest_fails(spark, tmp_path):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        J.parse_manifest_lines(spark, str(tmp_path)).collect()


@pytest.fixture(scope="module")
def small_listing(spark):
    """A made-up listing: sizes around the registration floor, one tracked object."""
    import datetime as dt
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    objects = spark.createDataFrame([
        ("s1/daily/gossip-202602010000.gsp.bz2", 1023, t, "a"),
        ("s1/daily/gossip-202602010100.gsp.bz2", 1024, t, "b"),
        ("s1/daily/gossip-202602010200.gsp.bz2", 5000, t, "c"),
        ("s1/daily/gossip-202602010300.gsp.bz2", 7000, t, "d"),
    ], "name string, size long, updated timestamp, md5_hash string")
    paths = spark.createDataFrame([("s1/daily/gossip-202602010300.gsp.bz2",)], "path string")
    return objects, paths


def test_registration_floor_and_limits(small_listing):
    from msglake.operators import catalog as C
    objects, paths = small_listing
    missing = [r.name[-20:] for r in C.list_missing(objects, paths).orderBy("position").collect()]
    assert missing == ["202602010200.gsp.bz2", "202602010100.gsp.bz2", "202602010000.gsp.bz2"]
    plan = [(r.position, r.size) for r in C.plan_registration(objects, paths, "u/").collect()]
    assert sorted(plan) == [(1, 5000), (2, 1024)]
    assert C.list_missing(objects, paths, limit=0).count() == 0
    assert C.list_missing(objects, paths, limit=2).count() == 2
    assert C.plan_registration(objects, paths, "u/", limit=0).count() == 2
    assert [r.size for r in C.plan_registration(objects, paths, "u/", limit=1).collect()] == [5000]
    assert C.latest_objects(objects, limit=0).count() == 0
    top = C.latest_objects(objects, limit=2).orderBy("position").collect()
    assert [r.position for r in top] == [1, 2] and {r.total_files for r in top} == {4}
    assert {r.total_bytes for r in top} == {1023 + 1024 + 5000 + 7000}


def test_history_size_is_an_exact_count(spark):
    from msglake.operators import dedup as D
    empty = spark.createDataFrame([], "seq long, msg binary")
    assert D.history_size(empty).first().messages == 0
    three = spark.createDataFrame([(1, bytearray(b"a")), (2, bytearray(b"b")), (3, bytearray(b"c"))],
                                  "seq long, msg binary")
    assert D.history_size(three).first().messages == 3


def test_resolve_with_another_folder_prefix(spark):
    """Requests made up for the test; the folder prefix is a parameter."""
    import datetime as dt
    from msglake.operators import catalog as C
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    objects = spark.createDataFrame([("s1/hourly/a.gsp.bz2", 10, t, "")], "name string, size long, updated timestamp, md5_hash string")
    requests = spark.createDataFrame([(1, "s1", "a.gsp.bz2"), (2, "s1", "hourly/a.gsp.bz2"), (3, "s1", " a.gsp.bz2")],
                                     "request_id long, site string, requested string")
    got = {r.request_id: r.found for r in C.resolve_requested(requests, objects, "u/", prefix="hourly/").collect()}
    assert got == {1: True, 2: True, 3: False}


def test_missing_times_become_the_given_one(spark, odd_root):
    objects = spark.read.parquet(f"{odd_root}/store_objects.parquet")
    undated = {r["name"] for r in objects.where("updated is null").select("name").collect()}
    listed = J.list_store_objects(spark, odd_root, as_of="2030-05-06 07:08:09").collect()
    given = {r["name"] for r in listed if r["updated"].year == 2030}
    assert given and given == undated & {r["name"] for r in listed}
