"""Properties of the archive codec and the dedup operators."""

import bz2

from hypothesis import HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F
from msglake.operators import dedup as D
from msglake.operators import messages as P
from msglake.operators import metrics as MT
from msglake.plans import feed as PF

from conftest import spark_rows

# Large messages make generation slow on a busy machine; that is not a failure of the code.
GENERATION = [HealthCheck.too_slow, HealthCheck.data_too_large, HealthCheck.large_base_example]

lengths = st.one_of(st.integers(0, 300), st.sampled_from([252, 253, 65535, 65536]))
messages = st.lists(lengths.flatmap(lambda n: st.binary(min_size=n, max_size=n)), max_size=6)


def test_dedup_is_idempotent(spark, root):
    once = D.dedup_first_seen(PF.unwrapped_feed(spark, root))
    twice = D.dedup_first_seen(once.drop("copies"))
    assert spark_rows(twice.select("seq", "msg"))[1] == spark_rows(once.select("seq", "msg"))[1]


def test_counters_add_up(spark, odd_root):
    raw = PF.raw_feed(spark, odd_root)
    c = MT.dedup_counters(P.admit_messages(raw)).first()
    assert c.incoming == c.invalid + c.unique + c.duplicates
    i = MT.ingest_counters(raw).first()
    assert i.incoming == i.invalid + i.published and i.published == c.incoming
    assert c.unique == PF.unique_messages(spark, odd_root).count()


def test_hot_message_is_one_row(spark, root):
    """The most repeated message collapses to one row whose copies equal its count."""
    clean = PF.unwrapped_feed(spark, root)
    top = clean.groupBy("msg").count().orderBy(F.desc("count")).first()
    row = D.dedup_first_seen(clean).filter(F.col("msg") == F.lit(top["msg"])).collect()
    assert len(row) == 1 and row[0].copies == top["count"]
