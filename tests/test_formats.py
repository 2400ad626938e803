"""Report and listing columns: readable sizes, size text, durations, ages, names."""

import pytest
from pyspark.sql import functions as F

from msglake.functions import formats as FM
from msglake.operators import archive as A


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


@pytest.mark.parametrize("size,text", [
    (0, "0 B"), (1023, "1023 B"), (1024, "1.0 KB"), (1280, "1.2 KB"), (91234, "89.1 KB"), (1048575, "1024.0 KB"),
    (7340032, "7.0 MB"), (3221225472, "3.0 GB")])
def test_readable_size(spark, size, text):
    assert one(spark, FM.readable_size(F.lit(size).cast("long"))) == text


def test_listing_sizes_give_gb_two_decimals(spark):
    assert one(spark, FM.readable_size(F.lit(1073741824).cast("long"), gb_decimals=2)) == "1.00 GB"


@pytest.mark.parametrize("text,size", [
    ("1.5 kb", 1536), ("2 megabytes", 2), ("12", 0), ("x MB", 0), (None, 0), ("498.1 KB", 510054),
    ("  7   B  ", 7), ("1 TB", 1099511627776), ("?", 0), ("1 2 3", 0), ("nan KB", 0)])
def test_size_from_text(spark, text, size):
    assert one(spark, FM.size_from_text(F.lit(text).cast("string"))) == size


@pytest.mark.parametrize("secs,text", [(59, "59s"), (60, "1m 0s"), (3599, "59m 59s"), (90000, "25h 0m"), (0, "0s")])
def test_duration(spark, secs, text):
    assert one(spark, FM.duration_text(F.lit(secs))) == text


@pytest.mark.parametrize("when,text", [
    (None, "Never"), ("", "Never"), ("not a time", "Unknown"),
    ("2026-02-01T11:58:01+00:00", "1m ago"), ("2026-01-31T12:00:00+00:00", "1d ago"),
    ("2026-02-01T11:59:30.5+00:00", "29s ago"), ("2026-02-01T09:00:00+00:00", "3h ago")])
def test_age(spark, when, text):
    now = F.lit("2026-02-01 12:00:00").cast("timestamp")
    assert one(spark, FM.age_text(F.lit(when).cast("string"), now)) == text


@pytest.mark.parametrize("name,path", [
    ("cx0001/daily/gossip-202602010000.gsp.bz2", "cx0001/daily/2026/gossip-202602010000.gsp.bz2"),
    ("cx0001/daily/notes.txt", "cx0001/daily/notes.txt"),
    ("cx0001/daily/GOSSIP-202602010000.gsp.bz2", "cx0001/daily/GOSSIP-202602010000.gsp.bz2"),
    ("daily/gossip-202501010000.gsp.bz2", "daily/2025/gossip-202501010000.gsp.bz2")])
def test_year_layout_path(spark, name, path):
    assert one(spark, FM.year_layout_path(F.lit(name))) == path


def test_archive_names_and_first_message_naming(spark):
    rows = [(1, "2026-02-01 10:17:09"), (2, "2026-02-01 10:45:00"), (3, "2026-02-02 00:00:00")]
    df = spark.createDataFrame(rows, "seq long, t string").select("seq", F.col("t").cast("timestamp").alias("received_at"))
    hourly = {r.seq: r.archive_name for r in A.assign_archive(df, "hourly").collect()}
    assert hourly == {1: "gossip-202602011000.gsp", 2: "gossip-202602011000.gsp", 3: "gossip-202602020000.gsp"}
    daily = {r.seq: r.archive_name for r in A.assign_archive(df, "daily").collect()}
    assert daily[1] == daily[2] == "gossip-202602010000.gsp"
    lazy = {r.seq: r.archive_name for r in A.assign_archive(df, "hourly", naming="first_message").collect()}
    assert lazy[1] == lazy[2] == "gossip-202602011017.gsp"
    with pytest.raises(ValueError):
        A.assign_archive(df, "weekly")
