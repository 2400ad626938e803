"""A real archive folder: written from a files table, read back by the ``gsp`` source."""

import os

import pytest
from msglake.sinks.folders import write_folder
from msglake.sources.folders import read_folder


def test_writer_refuses_paths_outside_the_folder(spark, tmp_path):
    df = spark.createDataFrame([("../escape.gsp", bytearray(b"x")), ("a/ok.gsp", bytearray(b"y"))],
                               "path string, content binary")
    out = {r.path: r for r in write_folder(df, str(tmp_path)).collect()}
    assert not out["../escape.gsp"].ok and out["a/ok.gsp"].ok
    assert not (tmp_path.parent / "escape.gsp").exists()


def test_streaming_gsp_writer_round_trip(spark, root, tmp_path):
    from msglake.operators import archive as A
    from msglake.plans import feed as PF
    from msglake.sinks.folders import write_gsp_folder

    bucketed = A.assign_archive(PF.unique_messages(spark, root), "hourly")
    report = write_gsp_folder(bucketed, str(tmp_path), prefix="s1/annex/daily/").collect()
    stats = A.archive_stats(PF.unique_messages(spark, root), "hourly").collect()
    assert sorted((r.path.split("/")[-1], r.messages, r.size) for r in report) == \
        sorted((r.archive_name, r.messages, r.file_bytes) for r in stats)
    on_disk = {p.name: p.stat().st_size for p in (tmp_path / "s1" / "annex" / "daily").iterdir()}
    assert on_disk == {r.path.split("/")[-1]: r.size for r in report}
    back = read_folder(spark, str(tmp_path), "records")
    assert back.count() == sum(r.messages for r in report)
