"""Property tests over generated rows (Hypothesis).  Each example runs small
Spark jobs, so the example counts are modest."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from dimforge.operators.facts import dedup
from dimforge.operators.microbatch import microbatch_dedup, microbatch_merge
from dimforge.operators.scd import Scd2Names, scd2_backfill

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
NAMES = Scd2Names("start", "end", "as_of")

snapshots = st.lists(
    st.tuples(st.sampled_from("abc"), st.integers(1, 12), st.sampled_from([None, "x", "y"])),
    min_size=1, max_size=30).map(lambda rows: list({(k, p): (k, p, c) for k, p, c in rows}.values()))


@SETTINGS
@given(rows=snapshots)
def test_scd2_round_trips_and_never_overlaps(spark, rows):
    df = spark.createDataFrame(rows, "k string, period int, cls string")
    scd = scd2_backfill(df, ["k"], ["cls"], "period", 12, names=NAMES).collect()
    expanded = sorted((r.k, p, r.cls) for r in scd for p in range(r.start, r.end + 1))
    assert expanded == sorted(rows)
    spans = sorted((r.k, r.start, r.end) for r in scd)
    for (k1, _, e1), (k2, s2, _) in zip(spans, spans[1:]):
        assert k1 != k2 or e1 < s2


events = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 10_000),
                            st.sampled_from([None, "n", "s", "e"])), min_size=1, max_size=40)


@SETTINGS
@given(rows=events, split=st.integers(0, 10_000))
def test_batch_merge_equals_one_aggregate(spark, rows, split):
    df = spark.createDataFrame(rows, "p int, t long, loc string")
    whole = microbatch_dedup(df, ["p"], "t", "loc", hourly=False)
    a = microbatch_dedup(df.where(F.col("t") < split), ["p"], "t", "loc", hourly=False)
    b = microbatch_dedup(df.where(F.col("t") >= split), ["p"], "t", "loc", hourly=False)
    for merged in (microbatch_merge(a, b, ["p"]), microbatch_merge(b, a, ["p"])):
        got = sorted(tuple(r) for r in merged.select(*whole.columns).collect())
        assert got == sorted(tuple(r) for r in whole.collect())


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3), st.sampled_from([None, "a", "b"])),
                     min_size=1, max_size=40), parts=st.integers(1, 5))
def test_dedup_ignores_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v int, w string")
    order = [F.col("v").asc_nulls_last(), F.col("w").asc_nulls_last()]
    one = dedup(df, ["k"], order)
    shuffled = dedup(df.repartition(parts).orderBy(F.rand(parts)), ["k"], order)
    assert sorted(map(tuple, one.collect()), key=repr) == \
        sorted(map(tuple, shuffled.collect()), key=repr)
    assert one.count() == len({k for k, _, _ in rows})
