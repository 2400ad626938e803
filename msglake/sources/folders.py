"""Archive folders on a shared file system as a Spark data source.

``spark.read.format("gsp").load(folder)`` lists the folder tree and reads
its files on the executors. Three modes (option ``mode``):

- ``records`` (default): one row per whole frame of every readable
  ``.gsp`` / ``.gsp.bz2`` file, as ``read_archives`` gives from a files
  table, decoded in bounded memory;
- ``audit``: one status row per archive file, as ``audit_archives``;
- ``files``: the files table itself (``path, size, modified, is_symlink,
  content``), zero-byte files and symlinks included, which Spark's
  ``binaryFile`` source leaves out or follows. Every job that takes the
  ``archive_files`` table can run on it.

Files are packed into read partitions of about ``maxPartitionBytes``
(default 128 MB); a file is never split. Paths are relative to the folder,
with ``/`` separators. The data source lists the tree on the driver;
``list_folder`` and ``folder_files`` list each top-level entry (a site) on
the executors instead, for folders too large to list in one place.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from msglake.sources.archives import AUDIT_SCHEMA, RECORD_SCHEMA, audit_file, record_batches

FILES_SCHEMA = "path string, size long, modified timestamp, is_symlink boolean, content binary"
_SCHEMAS = {"records": RECORD_SCHEMA, "audit": AUDIT_SCHEMA, "files": FILES_SCHEMA}
_DEFAULT_PARTITION_BYTES = 128 << 20
_BATCH_ROWS = 4096


class FilesPartition(InputPartition):
    def __init__(self, files: list[str]):
        super().__init__(files)
        self.files = files


def _list(root: str) -> list[tuple[str, int]]:
    """(relative path, size on disk) of every file and symlink under ``root``, sorted."""
    out = []
    for folder, dirs, names in os.walk(root, followlinks=False):
        dirs.sort()
        for name in sorted(names):
            full = os.path.join(folder, name)
            rel = os.path.relpath(full, root).replace(os.sep, "/")
            out.append((rel, os.lstat(full).st_size))
    return out


def _is_archive(rel: str) -> bool:
    return rel.endswith(".gsp") or rel.endswith(".gsp.bz2")


class ArchiveFolderReader(DataSourceReader):
    def __init__(self, options: dict, mode: str):
        self.root = options["path"]
        self.mode = mode
        self.partition_bytes = int(options.get("maxPartitionBytes", _DEFAULT_PARTITION_BYTES))

    def partitions(self):
        parts, current, size = [], [], 0
        for rel, n in _list(self.root):
            if self.mode != "files" and (not _is_archive(rel) or os.path.islink(os.path.join(self.root, rel))):
                continue
            if current and size + n > self.partition_bytes:
                parts.append(FilesPartition(current))
                current, size = [], 0
            current.append(rel)
            size += n
        if current:
            parts.append(FilesPartition(current))
        return parts or [FilesPartition([])]

    def _content(self, rel: str) -> bytes:
        with open(os.path.join(self.root, rel), "rb") as fh:
            return fh.read()

    def read(self, partition: FilesPartition) -> Iterator[pa.RecordBatch]:
        if self.mode == "files":
            yield from self._read_files(partition.files)
        elif self.mode == "audit":
            rows = [(rel, *audit_file(rel, self._content(rel))) for rel in partition.files]
            if rows:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("path", "status", "messages", "valid_bytes"), r)) for r in rows],
                    schema=pa.schema([("path", pa.string()), ("status", pa.string()), ("messages", pa.int64()),
                                      ("valid_bytes", pa.int64())]))
        else:
            yield from record_batches((rel, self._content(rel)) for rel in partition.files)

    def _read_files(self, files: list[str]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("modified", pa.timestamp("us", tz="UTC")),
                            ("is_symlink", pa.bool_()), ("content", pa.binary())])
        rows = []
        for rel in files:
            full = os.path.join(self.root, rel)
            st = os.lstat(full)
            link = os.path.islink(full)
            rows.append({
                "path": rel,
                "size": len(os.readlink(full)) if link else st.st_size,
                "modified": dt.datetime.fromtimestamp(st.st_mtime, tz=dt.timezone.utc),
                "is_symlink": link,
                "content": None if link else self._content(rel),
            })
            if len(rows) >= 64:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


class ArchiveFolderSource(DataSource):
    """``format("gsp")``: archive frames, audit rows or the files table of a folder tree."""

    @classmethod
    def name(cls) -> str:
        return "gsp"

    def _mode(self) -> str:
        mode = self.options.get("mode", "records")
        if mode not in _SCHEMAS:
            raise ValueError(f"mode must be one of {sorted(_SCHEMAS)}, not {mode!r}")
        return mode

    def schema(self) -> str:
        return _SCHEMAS[self._mode()]

    def reader(self, schema) -> DataSourceReader:
        return ArchiveFolderReader(self.options, self._mode())


def register(spark: SparkSession) -> None:
    """Make ``format("gsp")`` available in this session."""
    spark.dataSource.register(ArchiveFolderSource)


def read_folder(spark: SparkSession, folder: str, mode: str = "files", **options: str):
    """The files table, readable frames (``records``) or audit rows of a folder tree."""
    register(spark)
    return spark.read.format("gsp").options(mode=mode, **options).load(folder)



_LISTING = pa.schema([("path", pa.string()), ("size", pa.int64()), ("modified", pa.timestamp("us", tz="UTC")),
                      ("is_symlink", pa.bool_())])


def _lister(root: str):
    def list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in batch.column("top").to_pylist():
                rows = []
                base = os.path.join(root, top)
                entries = [(top, os.lstat(base).st_size)] if not os.path.isdir(base) or os.path.islink(base) else [
                    (f"{top}/{rel}", n) for rel, n in _list(base)]
                for rel, _ in entries:
                    full = os.path.join(root, *rel.split("/"))
                    st = os.lstat(full)
                    link = os.path.islink(full)
                    rows.append({"path": rel, "size": len(os.readlink(full)) if link else st.st_size,
                                 "modified": dt.datetime.fromtimestamp(st.st_mtime, tz=dt.timezone.utc),
                                 "is_symlink": link})
                    if len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema=_LISTING)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_LISTING)
    return list_subtrees


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file and symlink under ``folder``, listed on the executors.

    The driver reads only the folder's top level (one entry per site); each
    entry's subtree is listed by its own task. Zero-byte files and symlinks
    are included, symlinks with the length of their target as size.
    """
    tops = sorted(os.listdir(folder))
    names = spark.createDataFrame([(t,) for t in tops], "top string")
    if tops:
        names = names.repartition(min(len(tops), spark.sparkContext.defaultParallelism), "top")
    return names.mapInArrow(_lister(folder), "path string, size long, modified timestamp, is_symlink boolean")


def _reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*_LISTING, ("content", pa.binary())])
        for batch in batches:
            rows = batch.to_pylist()
            out, size = [], 0
            for r in rows:
                data = None
                if not r["is_symlink"]:
                    with open(os.path.join(root, *r["path"].split("/")), "rb") as fh:
                        data = fh.read()
                    size += len(data)
                out.append({**r, "content": data})
                if size >= 64 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
    return read


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files table of ``folder`` (content included), listed and read on the executors."""
    listing = list_folder(spark, folder)
    return listing.mapInArrow(_reader(folder), FILES_SCHEMA)
