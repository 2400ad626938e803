"""Feed cleaning, dedup and archive statistics: byte vectors, SQL and properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from msglake.operators import archive as A
from msglake.operators import dedup as D
from msglake.operators import messages as P
from msglake.plans import feed as J

from conftest import assert_same, duck, spark_rows

# Envelope cases: payload hex, kept by admission, kept by the filter, message after unwrapping.
ENVELOPES = [
    ("0A", False, False, None),
    ("0103FF", True, False, None),
    ("0102AA", True, True, "0102AA"),
    ("0A030102AA", True, True, "0102AA"),
    ("0A8A010100" + "00" * 136, True, True, "0100" + "00" * 136),
    ("0A8A0100" + "41" * 136, True, True, "0A8A0100" + "41" * 136),
    ("0A030102AA1001", True, True, "0102AA"),
    ("0A83000102AA", True, True, "0102AA"),
    ("0A83" + "80" * 8 + "000102AA", True, True, "0102AA"),
    ("0A83" + "80" * 9 + "000102AA", True, True, "0A83" + "80" * 9 + "000102AA"),
    ("0A" + "FF" * 9 + "7F0102", True, True, "0A" + "FF" * 9 + "7F0102"),
    ("0A80", True, True, "0A80"),
    ("0A040102AA", True, True, "0A040102AA"),
    ("0A010100", True, True, "0A010100"),
    ("0A030103AA", True, True, "0A030103AA"),
    ("0A050A030102AA", True, True, "0A050A030102AA"),
]


@pytest.fixture(scope="module")
def envelope_frame(spark):
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 0, t0 + dt.timedelta(minutes=i), bytearray.fromhex(h)) for i, (h, *_) in enumerate(ENVELOPES)]
    return spark.createDataFrame(rows, "seq long, shard int, received_at timestamp, payload binary")


def test_envelope_vectors(envelope_frame):
    admitted = {r.seq for r in P.admit_messages(envelope_frame).collect()}
    filtered = {r.seq for r in P.filter_messages(envelope_frame).collect()}
    cleaned = {r.seq: r for r in P.clean_messages(envelope_frame).collect()}
    for i, (h, adm, keep, want) in enumerate(ENVELOPES):
        assert (i in admitted) == adm, h
        assert (i in filtered) == keep, h
        if keep:
            assert bytes(cleaned[i].msg).hex().upper() == want, h
            assert cleaned[i].unwrapped == (want != h), h


def test_malformed_length_flow(spark):
    """Two copies of a made-up payload that ends before its stated length, then another: nothing unwraps."""
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    a = bytearray.fromhex("0AC8010102" + "5A" * 150)
    b = bytearray.fromhex("0AC8010102" + "6B" * 150)
    raw = spark.createDataFrame([(1, 0, t0, a), (2, 0, t0, a), (3, 0, t0, b)],
                                "seq long, shard int, received_at timestamp, payload binary")
    c = J.MT.dedup_counters(raw).first()
    assert (c.incoming, c.unique, c.duplicates, c.protobuf_stripped) == (3, 2, 1, 0)
    unique = D.dedup_first_seen(P.clean_messages(raw)).collect()
    assert sorted(len(r.msg) for r in unique) == [155, 155]
    assert {r.seq for r in unique} == {1, 3}


CASES = [
    (J.hourly_archive_stats, J.HOURLY_ARCHIVE_STATS_SQL),
    (J.daily_archive_stats, J.DAILY_ARCHIVE_STATS_SQL),
    (J.first_seen_messages, J.FIRST_SEEN_MESSAGES_SQL),
    (J.unwrapped_feed, J.UNWRAPPED_FEED_SQL),
    (J.feed_ingest_counters, J.FEED_INGEST_COUNTERS_SQL),
    (J.feed_dedup_counters, J.FEED_DEDUP_COUNTERS_SQL),
    (J.feed_history_size, J.FEED_HISTORY_SIZE_SQL),
    (J.duplicate_rate_by_type, J.DUPLICATE_RATE_BY_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_dedup_does_not_depend_on_partitioning(spark, root):
    raw = J.raw_feed(spark, root)
    base = spark_rows(D.dedup_first_seen(P.clean_messages(raw)).select("seq", "msg"))[1]
    for n in (1, 3, 17):
        again = D.dedup_first_seen(P.clean_messages(raw.repartition(n)))
        assert spark_rows(again.select("seq", "msg"))[1] == base


def test_history_probe_equals_one_batch(spark, root):
    unique = J.unique_messages(spark, root)
    new_last_day = J.new_messages_last_day(spark, root)
    last_day = J.raw_feed(spark, root).agg(F.date_trunc("day", F.max("received_at"))).first()[0]
    want = unique.filter(F.col("received_at") >= F.lit(last_day))
    assert spark_rows(new_last_day.select("seq", "msg"))[1] == spark_rows(want.select("seq", "msg"))[1]


def test_message_ids_are_dense_in_arrival_order(spark, root):
    ids = J.message_ids(spark, root).orderBy("id").collect()
    assert [r.id for r in ids] == list(range(1, len(ids) + 1))
    keys = [(r.received_at, r.seq) for r in ids]
    assert keys == sorted(keys)


def test_running_totals_end_at_file_size(spark, root):
    totals = J.running_hourly_totals(spark, root)
    last = totals.groupBy("archive_name").agg(F.max("file_messages").alias("m"), F.max("file_bytes").alias("b"))
    stats = J.hourly_archive_stats(spark, root)
    assert spark_rows(last.select("archive_name", "m", "b"))[1] == \
        spark_rows(stats.select("archive_name", "messages", "file_bytes"))[1]


def test_open_archive_status(spark):
    t = dt.datetime(2026, 2, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(1, t, bytearray(b"\x01\x02" + b"a" * 10))]
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, msg binary")
    r = A.open_archive_status(df, "hourly", "2026-02-01 10:59:59").first()
    assert r.seconds_to_rotation == 1 and r.next_rotation.hour == 11 and r.messages == 1
    r = A.open_archive_status(df, "hourly", "2026-02-01 10:00:00").first()
    assert r.seconds_to_rotation == 3600 and r.time_to_rotation == "1h 0m"
    r = A.open_archive_status(df, "daily", "2026-02-01 00:00:00").first()
    assert r.next_rotation.day == 2


def test_running_totals_equal_a_plain_window(spark, root):
    from pyspark.sql import Window
    from msglake.functions import messages as M
    bucketed = A.assign_archive(J.unique_messages(spark, root), "hourly")
    w = Window.partitionBy("archive_name").orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = bucketed.select("seq", F.count(F.lit(1)).over(w).alias("m"),
                            (F.sum(M.frame_bytes("msg")).over(w) + 4).alias("b"))
    scanned = A.running_archive_totals(bucketed).select("seq", F.col("file_messages").alias("m"),
                                                        F.col("file_bytes").alias("b"))
    assert spark_rows(scanned)[1] == spark_rows(plain)[1]
