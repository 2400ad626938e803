"""Registering store objects in the manifest, and publishing pending archives.

The manifest is a table of ``path, url``. Registration is an upsert keyed
on ``path``: a path already present keeps its URL, a new one is added, and
repeating the same plan adds nothing. Publishing compresses pending files,
places them in the store table, and registers their targets; each file's
outcome is a row, so one failure never stops the rest.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.functions.formats import basename, first_segment
from msglake.sinks.archives import BZIP2_LEVEL


def merge_manifest(manifest: DataFrame, plan: DataFrame) -> DataFrame:
    """Upsert ``plan`` (path, url) into ``manifest`` (path, url): ``path, url, source``.

    Existing paths keep their URL (``source`` existing); new paths take the
    plan's URL (``source`` added; the least URL if the plan names a path twice).
    """
    existing = manifest.select("path", "url", F.lit("existing").alias("source"))
    proposed = (plan.filter(F.col("path").isNotNull()).groupBy("path").agg(F.min("url").alias("url"))
                .join(manifest.select("path"), "path", "left_anti")
                .select("path", "url", F.lit("added").alias("source")))
    return existing.unionByName(proposed)


def registration_outcome(plan: DataFrame, merged: DataFrame) -> DataFrame:
    """Per planned entry: ``ok`` when its path is in the merged manifest, else an error text."""
    present = merged.select("path", F.lit(True).alias("_in"))
    out = plan.join(present, "path", "left")
    ok = F.coalesce(F.col("_in"), F.lit(False))
    error = (F.when(ok, F.lit(None).cast("string"))
             .when(F.col("path").isNull(), F.lit("no path to register under"))
             .otherwise(F.lit("entry missing from the manifest after registration")))
    return out.withColumn("ok", ok).withColumn("error", error).drop("_in")


_PUBLISH_ARROW = pa.schema([("path", pa.string()), ("target", pa.string()), ("ok", pa.bool_()),
                            ("error", pa.string()), ("size", pa.int64()), ("md5_hash", pa.string()),
                            ("content", pa.binary())])


def _publish_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        out = {f.name: [] for f in _PUBLISH_ARROW}
        for r in rows:
            data, error = None, None
            try:
                raw = r["content"]
                if raw is None:
                    raise OSError("file is unreadable: no content")
                data = bz2.compress(raw, BZIP2_LEVEL) if r["needs_compression"] else raw
            except Exception as exc:  # one bad file becomes an error row
                error = f"{type(exc).__name__}: {exc}"
            out["path"].append(r["path"])
            out["target"].append(r["target"])
            out["ok"].append(error is None)
            out["error"].append(error)
            out["size"].append(None if data is None else len(data))
            out["md5_hash"].append(None if data is None else base64.b64encode(hashlib.md5(data).digest()).decode())
            out["content"].append(r["content"] if data is None else data)
        yield pa.RecordBatch.from_pydict(out, schema=_PUBLISH_ARROW)


def prepare_uploads(pending: DataFrame) -> DataFrame:
    """Compress pending plain files (``path, target, needs_compression, content``) and hash them, one row per file.

    Output: ``path, target, ok, error, size, md5_hash, content``; a file that
    cannot be read or compressed has ``ok`` false, an error and its content as it was.
    """
    return pending.select("path", "target", "needs_compression", "content").mapInArrow(
        _publish_batches,
        "path string, target string, ok boolean, error string, size long, md5_hash string, content binary")


def repair_manifest(objects: DataFrame, manifest: DataFrame, base_url: str, min_size: int = 1024) -> DataFrame:
    """What happens to each path so that every object is tracked once, under its own name: path, url, state.

    ``objects`` is the store listing and ``manifest`` the paths tracked now. An object
    belongs in the manifest if it is tracked already, under its name or in another
    folder of its site, or if it has ``min_size`` bytes. ``state`` is ``kept`` or
    ``added`` for these, ``replaced`` for another path of a listed object, and
    ``orphaned`` for a path without one. Only paths to keep have a ``url``.
    """
    def place(name: str) -> list[Column]:
        return [first_segment(name).alias("site"), basename(name).alias("file")]

    tracked = manifest.select("path").distinct()
    listed = objects.select("name", "size", *place("name"))
    by_file = tracked.select(*place("path")).distinct().withColumn("_tracked", F.lit(True))
    wanted = listed.join(by_file, ["site", "file"], "left").where((F.col("size") >= min_size) | F.col("_tracked"))
    files = listed.select("site", "file").distinct().withColumn("_listed", F.lit(True))
    old = tracked.select("path", *place("path")).join(files, ["site", "file"], "left")
    both = old.select("path", "_listed").join(wanted.select(F.col("name").alias("path"), F.lit(True).alias("_wanted")).distinct(), "path", "left")
    gone = both.select("path", F.when(F.col("_wanted"), "kept").when(F.col("_listed"), "replaced").otherwise("orphaned").alias("state"))
    new = wanted.select(F.col("name").alias("path")).distinct().join(tracked, "path", "left_anti").withColumn("state", F.lit("added"))
    url = F.when(F.col("state").isin("kept", "added"), F.concat(F.lit(base_url), "path"))
    return gone.union(new).select("path", url.alias("url"), "state")
