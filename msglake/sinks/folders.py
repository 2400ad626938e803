"""Writing real files into a folder on a shared file system.

``write_folder`` materialises a files table; ``write_gsp_folder`` streams
archive frames straight into GSP files.

Each row's ``content`` is written to ``<folder>/<path>`` by the task that
holds the row: first to a temporary name beside the target, then renamed
over it, so a reader never sees half a file and a retried task simply
writes the same file again. Symlink rows (no content) are reported and
skipped. The folder must be reachable by every executor under the same path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions.messages import ARCHIVE_HEADER
from msglake.sinks.archives import encode_prefix

_OUT = pa.schema([("path", pa.string()), ("size", pa.int64()), ("ok", pa.bool_()), ("error", pa.string())])


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            out = {"path": [], "size": [], "ok": [], "error": []}
            for i, rel in enumerate(paths):
                data = contents[i].as_py()
                size, error = None, None
                if data is None:
                    error = "no content to write"
                elif rel.startswith("/") or ".." in rel.split("/"):
                    error = "path leaves the folder"
                else:
                    target = os.path.join(folder, *rel.split("/"))
                    temp = f"{target}.tmp-{uuid.uuid4().hex}"
                    try:
                        os.makedirs(os.path.dirname(target), exist_ok=True)
                        with open(temp, "wb") as fh:
                            fh.write(data)
                        os.replace(temp, target)
                        size = len(data)
                    except OSError as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if os.path.exists(temp):
                            os.remove(temp)
                out["path"].append(rel)
                out["size"].append(size)
                out["ok"].append(error is None)
                out["error"].append(error)
            yield pa.RecordBatch.from_pydict(out, schema=_OUT)
    return write


def write_folder(files: DataFrame, folder: str) -> DataFrame:
    """Write every row with content to ``<folder>/<path>``; one outcome row per input row.

    Lazy like any DataFrame: the files are written when the result is computed.
    """
    return files.select("path", "content").mapInArrow(_writer(folder), "path string, size long, ok boolean, error string")


def _gsp_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("messages", pa.int64()), ("size", pa.int64())])
        current, fh, temp, count, size = None, None, None, 0, 0

        def close():
            fh.close()
            os.replace(temp, os.path.join(folder, *current.split("/")))
            return pa.RecordBatch.from_pydict({"path": [current], "messages": [count], "size": [size]},
                                              schema=schema)

        try:
            for batch in batches:
                names = batch.column("path").to_pylist()
                msgs = batch.column("msg")
                for i, name in enumerate(names):
                    if name != current:
                        if current is not None:
                            yield close()
                        target = os.path.join(folder, *name.split("/"))
                        os.makedirs(os.path.dirname(target), exist_ok=True)
                        current, temp, count, size = name, f"{target}.tmp-{uuid.uuid4().hex}", 0, 4
                        fh = open(temp, "wb")
                        fh.write(ARCHIVE_HEADER)
                    body = msgs[i].as_py()
                    prefix = encode_prefix(len(body))
                    fh.write(prefix)
                    fh.write(body)
                    count += 1
                    size += len(prefix) + len(body)
            if current is not None:
                yield close()
                current = None
        finally:
            if current is not None and fh is not None:
                fh.close()
                if os.path.exists(temp):
                    os.remove(temp)
    return write


def write_gsp_folder(bucketed: DataFrame, folder: str, prefix: str = "") -> DataFrame:
    """Write each ``archive_name``'s messages, in arrival order, straight to ``<folder>/<prefix><name>``.

    Frames stream from the sorted partition to disk: memory stays constant
    however large a file is. A file appears under its name only once it is
    complete. Returns ``path, messages, size`` per file written.
    """
    rows = bucketed.select(F.concat(F.lit(prefix), F.col("archive_name")).alias("path"), "received_at", "seq", "msg")
    ordered = rows.repartition("path").sortWithinPartitions("path", "received_at", "seq")
    return ordered.select("path", "msg").mapInArrow(_gsp_writer(folder), "path string, messages long, size long")
