"""Single files read by many tasks, against one walk through each. All bytes are made up for the tests."""

import bz2
import random

import pytest
from msglake.sources import splits as S


def listing(spark, files):
    return spark.createDataFrame([(name, len(data)) for name, data in files.items()], "path string, size long")


def test_bzip2_blocks_equal_one_stream(spark, tmp_path):
    rng = random.Random(5)
    text = b" ".join(rng.choice([b"harbour", b"boat", b"lamp", rng.randbytes(6)]) for _ in range(400_000))
    packed = bz2.compress(text, 9)
    # Random bytes grow when compressed, so a whole small stream inside them keeps its marks: false ones.
    inside = bz2.compress(rng.randbytes(300_000) + bz2.compress(b"decoy" * 50) + rng.randbytes(300_000), 1)
    files = {
        "text.bz2": packed, "streams.bz2": packed + bz2.compress(b"", 9) + bz2.compress(b"tail", 1) + inside,
        "cut.bz2": packed[:-9], "damaged.bz2": packed[:400_000] + b"\x00\x01" + packed[400_002:], "nothing.bz2": bz2.compress(b""),
        "not.bz2": b"plain text", "zero.bz2": b"", "trailing.bz2": packed + b"xx",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    found = {}
    rows = S.decompress_split_files(listing(spark, files), str(tmp_path), 100_000).orderBy("path", "offset").collect()
    for r in rows:
        assert r["offset"] == len(found.get(r["path"], b""))
        found[r["path"]] = found.get(r["path"], b"") + bytes(r["content"])
    assert found == {name: bz2.decompress(files[name]) for name in ("text.bz2", "streams.bz2", "nothing.bz2")}
    assert len(rows) > 4


def test_a_mark_by_chance_does_not_end_a_block():
    packed = bz2.compress(b"boat " * 10_000)
    start, end = S.find_marks(packed, S._BLOCK_MARK)[0], S.find_marks(packed, S._END_MARK)[0]
    assert start == 32 and S.decompress_block(packed, start, end) == b"boat " * 10_000
    assert S.decompress_block(packed, start, end - 13) is None and S.decompress_block(packed, start + 5, end) is None
