"""Single large archive files, read by many tasks at once.

``read_split_archives`` and ``audit_split_archives`` read plain files in byte
ranges. Frames carry no marks, so a range cannot tell where its first frame
starts. Each range is therefore tried from several places at once: their chains
of frames soon run together and leave the range at the same byte, which is the
likely start for the next range. Then every range is walked from the start that
the one before gives. The header fixes the first range, so the result is that of
one walk through the whole file. Where a start was still wrong after two rounds,
one task walks the rest of that file, range by range.

``decompress_split_files`` reads bzip2 files in byte ranges. Their blocks start
with a mark at any bit, and each block is decompressed as a stream of its own. A
file counts only if its blocks follow each other without a gap up to its end.

The files lie in a folder that every executor mounts at the same path.
"""

from __future__ import annotations

import bz2
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglake.functions.messages import ARCHIVE_HEADER
from msglake.session import checkpoint_root, run_folder
from msglake.sinks.tables import write_table
from msglake.sources.archives import (AUDIT_SCHEMA, BAD_HEADER, EMPTY, NON_CANONICAL, OK, READABLE, RECORD_SCHEMA, TRUNCATED,
                                      WIDE_PREFIXES)

SPLIT_BYTES = 64 << 20
_STARTS = 64  # places from which a range is tried
_OVER = 8  # bytes behind a range that its last frame's prefix may need
_STOPPED = -1  # the exit of a range behind which nothing can be read

_SPLIT = "path string, size long, start long, stop long, entry long, leave long, frames long, problem string, valid long"
_SPLIT_ARROW = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _SPLIT.split(", ")])


def _frame(data: bytes, base: int, size: int, at: int) -> tuple[int, int] | str:
    """Where the frame at ``at`` has its message and where it ends, or what is wrong with it."""
    tag = data[at - base]
    body, length = at + 1, tag
    if tag in WIDE_PREFIXES:
        width, smallest = WIDE_PREFIXES[tag]
        body += width
        if body > size:
            return TRUNCATED
        length = int.from_bytes(data[at + 1 - base:body - base], "big")
        if length < smallest:
            return NON_CANONICAL
    return (body, body + length) if body + length <= size else TRUNCATED


def likely_exit(data: bytes, base: int, stop: int, size: int) -> int:
    """The byte at which most chains of frames leave the range that starts at ``base``."""
    leaves, votes = {}, Counter()
    for start in range(base, min(stop, base + _STARTS)):
        at, chain = start, []
        while at is not None and at < stop and at not in leaves:
            chain.append(at)
            found = _frame(data, base, size, at)
            at = None if isinstance(found, str) else found[1]
        end = leaves.get(at, at)
        leaves.update(dict.fromkeys(chain, end))
        votes[end] += 1
    del votes[None]
    return votes.most_common(1)[0][0] if votes else stop


def walk_range(data: bytes, base: int, stop: int, size: int, entry: int) -> tuple[int, int, str | None]:
    """From the frame at ``entry``: where the range is left, its number of frames, and the problem that ends it."""
    at, frames = entry, 0
    while at < stop:
        found = _frame(data, base, size, at)
        if isinstance(found, str):
            return at, frames, found
        at, frames = found[1], frames + 1
    return at, frames, None


def _walker(folder: str, in_order: bool = False):
    """Walks ranges from their entries; ``in_order``, a file's later ranges start where the one before was left."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = {"path": None}
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                if in_order and r["path"] == before["path"]:
                    r["entry"] = before["leave"]
                entry, base, stop, before = r["entry"], r["start"], r["stop"], r
                r.update(frames=0, problem=None, valid=None)
                if base and entry is not None and (entry == _STOPPED or entry >= stop):
                    r["leave"] = entry  # nothing is left to read, or one frame covers the whole range
                    continue
                with open(os.path.join(folder, r["path"]), "rb") as file:
                    file.seek(base)
                    data = file.read(stop - base + _OVER)
                if entry is None:
                    r["leave"] = likely_exit(data, base, stop, r["size"])
                elif base == 0 and data[:4] != ARCHIVE_HEADER:
                    r.update(leave=_STOPPED, problem=BAD_HEADER, valid=0)
                else:
                    at, r["frames"], r["problem"] = walk_range(data, base, stop, r["size"], entry)
                    r["leave"], r["valid"] = (_STOPPED, at) if r["problem"] else (at, None)
            yield pa.RecordBatch.from_pylist(rows, schema=_SPLIT_ARROW)
    return walk


def _ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """The byte ranges of each file: path, size, start, stop."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    return files.where("size > 0").select("path", F.col("size").cast("long"), start.alias("start")).withColumn(
        "stop", F.least(F.col("start") + split_bytes, "size"))


def _spread(ranges: DataFrame) -> DataFrame:
    """A task for each range where there are few, and even shares where there are many."""
    return ranges.repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "start")


def locate_frames(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The byte ranges of plain archive files (path, size), each with the first frame in it.

    Returns path, size, start, stop, entry (the frame to start from), leave, frames,
    problem and valid (the last sound byte before a problem).
    """
    checkpoint_root(files.sparkSession)
    first = F.when(F.col("start") == 0, len(ARCHIVE_HEADER)).cast("long")
    nothing = {c: F.lit(None).cast("long") for c in ("leave", "frames", "valid")} | {"problem": F.lit(None).cast("string")}
    todo = _ranges(files, split_bytes).withColumn("entry", first).withColumns(nothing).select(*_SPLIT_ARROW.names)
    found = _spread(todo).mapInArrow(_walker(folder), _SPLIT).checkpoint()
    order = Window.partitionBy("path").orderBy("start")
    for last in (False, True):
        given = F.when(F.col("start") == 0, F.col("entry")).otherwise(F.lag("leave").over(order))
        linked = found.withColumn("given", given)
        stale = ~F.col("given").eqNullSafe(F.col("entry"))
        if last:  # from the first wrong start on, so that each range meets the one before it
            linked = linked.withColumn("wrong", F.max(stale).over(order))
            stale = F.col("wrong")
        todo = linked.where(stale).withColumn("entry", F.col("given")).select(*found.columns)
        todo = todo.repartition("path").sortWithinPartitions("path", "start") if last else _spread(todo)
        found = (linked.where(~stale).select(*found.columns)
                 .unionByName(todo.mapInArrow(_walker(folder, last), _SPLIT)).checkpoint())
    return found


def _file_status(files: DataFrame, ranges: DataFrame) -> DataFrame:
    whole = ranges.groupBy("path").agg(F.max("problem").alias("problem"), F.sum("frames").alias("frames"),
                                       F.max("valid").alias("valid"))
    status = F.when(F.col("size") == 0, EMPTY).otherwise(F.coalesce("problem", F.lit(OK)))
    return files.select("path", "size").join(whole, "path", "left").select(
        "path", status.alias("status"), F.coalesce("frames", F.lit(0)).alias("messages"),
        F.coalesce("valid", "size").cast("long").alias("valid_bytes"))


def audit_split_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """What ``audit_archives`` reports, for plain files (path, size) in ``folder``, each read by many tasks."""
    return _file_status(files, locate_frames(files, folder, split_bytes)).select(*[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])


def _reader(folder: str, batch_bytes: int = 32 << 20):
    schema = pa.schema([("path", pa.string()), ("ordinal", pa.int64()), ("offset", pa.int64()), ("msg", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                with open(os.path.join(folder, r["path"]), "rb") as file:
                    file.seek(r["entry"])
                    data = file.read(r["leave"] - r["entry"])  # the last frame may reach beyond the range
                at, rows, held = r["entry"], [], 0
                for ordinal in range(r["before"] + 1, r["before"] + r["frames"] + 1):
                    body, end = _frame(data, r["entry"], r["size"], at)
                    rows.append((r["path"], ordinal, at, data[body - r["entry"]:end - r["entry"]]))
                    at, held = end, held + end - body
                    if held >= batch_bytes or ordinal == r["before"] + r["frames"]:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
    return read


def read_split_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """What ``read_archives`` returns, for plain files (path, size) in ``folder``, each read by many tasks."""
    ranges = locate_frames(files, folder, split_bytes)
    good = _file_status(files, ranges).where(F.col("status").isin(*READABLE)).select("path")
    order = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    leave = F.when(F.col("leave") == _STOPPED, F.col("valid")).otherwise(F.col("leave"))
    known = ranges.withColumns({"before": F.coalesce(F.sum("frames").over(order), F.lit(0)), "leave": leave}).where("frames > 0")
    return _spread(known.join(good, "path", "left_semi")).mapInArrow(_reader(folder), RECORD_SCHEMA)


# --- bzip2 ---------------------------------------------------------------------

_BLOCK_MARK, _END_MARK = 0x314159265359, 0x177245385090  # 48 bits each, at any bit of the file
_LONGEST_BLOCK = 1 << 20  # compressed bytes; a block holds at most 900,000 plain bytes and grows by about a hundredth
_BLOCK = "path string, size long, at long, follow long, content binary"


def find_marks(data: bytes, mark: int) -> list[int]:
    """The bits at which a 48-bit mark stands in ``data``."""
    found = []
    for shift in range(8):
        pattern = (mark << 8 - shift).to_bytes(7, "big")
        inner, at = pattern[1:6], 0  # five whole bytes; the bits before and behind them are compared after
        while (at := data.find(inner, at + 1)) >= 0:
            window = int.from_bytes(data[at - 1:at + 6].ljust(7, b"\0"), "big")
            if window >> 8 - shift & (1 << 48) - 1 == mark and (at - 1) * 8 + shift + 48 <= len(data) * 8:
                found.append((at - 1) * 8 + shift)
    return sorted(found)


def _bits(data: bytes, start: int, stop: int) -> int:
    whole = int.from_bytes(data[start >> 3:stop + 7 >> 3], "big")
    return whole >> (-stop & 7) & (1 << stop - start) - 1


def decompress_block(data: bytes, start: int, stop: int) -> bytes | None:
    """The plain bytes of the block between two bits, or None if there is none: a mark may occur by chance."""
    checksum = _bits(data, start + 48, start + 80)
    stream = _bits(data, start, stop) << 80 | _END_MARK << 32 | checksum
    length = stop - start + 80
    packed = b"BZh9" + (stream << (-length & 7)).to_bytes(length + 7 >> 3, "big")
    try:
        return bz2.decompress(packed)
    except (OSError, ValueError, EOFError):
        return None


def _after_end(data: bytes, end: int) -> int:
    """The bit behind an end mark at which the next stream's first block or end stands, or the end of the data."""
    stream = end + 80 + 7 & ~7
    return stream + 32 if data[stream >> 3:(stream >> 3) + 3] == b"BZh" else stream


def _decompressor(folder: str):
    schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("at", pa.int64()), ("follow", pa.int64()),
                        ("content", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                base = max(0, r["start"] - 4)  # a stream's header may stand before its first mark
                with open(os.path.join(folder, r["path"]), "rb") as file:
                    file.seek(base)
                    data = file.read(r["stop"] - base + _LONGEST_BLOCK)
                ends = set(find_marks(data, _END_MARK))
                blocks = find_marks(data, _BLOCK_MARK)
                marks = sorted([*blocks, *ends])
                for k, at in enumerate(marks):
                    if not r["start"] * 8 <= base * 8 + at < r["stop"] * 8:
                        continue
                    if at in ends:  # a stream without blocks
                        empty = at % 8 == 0 and data[at // 8 - 4:at // 8 - 1] == b"BZh"
                        found = [(b"", _after_end(data, at))] if empty else []
                    else:
                        tries = (stop for stop in marks[k + 1:] if stop - at <= _LONGEST_BLOCK * 8)
                        found = ((content, _after_end(data, stop) if stop in ends else stop) for stop in tries
                                 if (content := decompress_block(data, at, stop)) is not None)
                    for content, follow in found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([v], f.type) for v, f in
                             zip((r["path"], r["size"], base * 8 + at, base * 8 + follow, content), schema)], schema=schema)
                        break
    return run


def decompress_split_files(files: DataFrame, folder: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Plain bytes of the bzip2 files (path, size) in ``folder``, each decompressed by many tasks.

    Returns path, offset and content, a row per block of at most 900,000 bytes.
    Files that are cut off, damaged or not bzip2 have no rows. The blocks are
    written once to a run folder, since only the last one shows a file complete.
    """
    spark = files.sparkSession
    blocks = write_table(_spread(_ranges(files, split_bytes)).mapInArrow(_decompressor(folder), _BLOCK),
                         run_folder(spark, "decompress_split_files"), "blocks")
    order = Window.partitionBy("path").orderBy("at")
    places = blocks.select("path", "size", "at", "follow", F.length("content").alias("bytes")).withColumns({
        "gap": F.col("at") != F.coalesce(F.lag("follow").over(order), F.lit(32)),
        "offset": F.coalesce(F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    whole = places.groupBy("path").agg(F.bool_or("gap").alias("gap"), F.max("follow").alias("last"), F.max("size").alias("size"))
    whole = whole.where("not gap and last = size * 8").select("path")
    return blocks.join(places.join(whole, "path", "left_semi").select("path", "at", "offset"), ["path", "at"]).select(
        "path", "offset", "content")
