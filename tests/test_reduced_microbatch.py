"""Reduced facts and microbatch merges: folds, reruns and laws."""

from pyspark.sql import functions as F

from dimforge.operators.microbatch import microbatch_dedup, microbatch_rollup
from dimforge.plans import product, web_reduced


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_loads_fold_to_backfill(spark, small_dir):
    state = None
    for day in ["2023-01-01", "2023-01-02", "2023-01-03"]:
        state = web_reduced.array_metrics_load(spark, small_dir, day, prev=state).checkpoint()
    back = web_reduced.array_metrics_backfill(spark, small_dir, "2023-01-03") \
        .where(F.col("month_start") == F.lit("2023-01-01").cast("date"))
    assert _rows(state) == _rows(back)


def test_rerun_and_skipped_day(spark, small_dir):
    """Loading day 3 then day 2 (a late day) and rerunning day 3 gives the
    same arrays as loading 1, 2, 3 in order."""
    s1 = web_reduced.array_metrics_load(spark, small_dir, "2023-01-01").checkpoint()
    s3 = web_reduced.array_metrics_load(spark, small_dir, "2023-01-03", prev=s1).checkpoint()
    s2 = web_reduced.array_metrics_load(spark, small_dir, "2023-01-02", prev=s3).checkpoint()
    again = web_reduced.array_metrics_load(spark, small_dir, "2023-01-03", prev=s2)
    in_order = web_reduced.array_metrics_load(spark, small_dir, "2023-01-03")
    assert _rows(again) == _rows(in_order)


def test_rollup_daily_law(spark, small_dir):
    """The unpacked roll-up equals hits of identified users per day."""
    daily = {(r.event_date, r.value) for r in web_reduced.array_metrics_daily(spark, small_dir)
             .collect() if r.value}
    hits = web_reduced.daily_user_hits(spark, small_dir).groupBy("day").agg(F.sum("hits").alias("n"))
    assert daily == {(r.day, r.n) for r in hits.collect()}


def test_batch_merge_equals_all_at_once(spark, mid_dir):
    merged = product.product_events_batch_merge(spark, mid_dir)
    whole = microbatch_dedup(product.inputs.product_events(spark, mid_dir), product.KEYS,
                             "event_timestamp_epoch", "event_location", hourly=False)
    assert _rows(merged) == _rows(whole.select(*merged.columns))


def test_rollup_of_hours_equals_direct_daily(spark, mid_dir):
    rolled = product.product_events_daily_rollup(spark, mid_dir).drop("num_hours")
    events = product.inputs.product_events(spark, mid_dir).withColumn(
        "event_date", F.date_from_unix_date(F.floor(F.col("event_timestamp_epoch") / 86400000)
                                            .cast("int")))
    direct = microbatch_dedup(events, [*product.KEYS, "event_date"], "event_timestamp_epoch",
                              "event_location", hourly=False)
    assert _rows(rolled) == _rows(direct.select(*rolled.columns))


def test_rollup_is_order_free(spark):
    """Merging batches in any grouping gives the same aggregate."""
    # Made-up batch aggregates of one product.
    a = spark.createDataFrame([(1, 10, 20, 2, {"x": 10})], "p int, first_event_epoch long, "
                              "last_event_epoch long, num_hits long, locations map<string,long>")
    b = spark.createDataFrame([(1, 5, 15, 1, {"x": 12, "y": 5})], a.schema)
    c = spark.createDataFrame([(1, 30, 40, 3, {})], a.schema)
    one = microbatch_rollup(a.unionByName(b).unionByName(c), ["p"]).collect()[0]
    two = microbatch_rollup(microbatch_rollup(c.unionByName(b), ["p"]).unionByName(a),
                            ["p"]).collect()[0]
    assert one == two
    assert (one.first_event_epoch, one.last_event_epoch, one.num_hits) == (5, 40, 6)
    assert one.locations == {"x": 10, "y": 5}


def test_rollup_keeps_every_slot_of_a_year(spark):
    import pytest
    from dimforge.operators.reduced import array_rollup

    rows = spark.createDataFrame([("a", list(range(365))), ("a", [1] * 365)], "k string, v array<int>")
    assert array_rollup(rows, ["k"], "v").first().total_array == [i + 1 for i in range(365)]
    with pytest.raises(Exception, match="365 slots"):
        array_rollup(rows, ["k"], "v", length=31).collect()


def test_rollup_keeps_null_groups_and_empty_arrays(spark):
    from dimforge.operators.reduced import array_rollup

    rows = spark.createDataFrame([(None, [1, 2]), (None, [3]), ("a", []), ("a", [4])], "k string, v array<int>")
    for length in (None, 5):
        out = {r[0]: (r[1], r[2]) for r in array_rollup(rows, ["k"], "v", length=length).collect()}
        assert out == {None: ([4, 2], 2), "a": ([4], 2)}
