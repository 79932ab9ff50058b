"""Facts, checks and the property graph."""

import os

import pytest
from pyspark.sql import functions as F

from dimforge.functions import event_ts_from_text, mmss_to_minutes
from dimforge.operators.checks import CheckFailed, check_primary_key
from dimforge.plans import games, inputs, lake


def test_minutes_parsing(spark):
    rows = [("34:30",), ("34",), ("--",), ("x",), ("",), ("12:3O",), (None,), ("0:05",)]
    df = spark.createDataFrame(rows, "m string").select(mmss_to_minutes("m").alias("v"))
    got = [r.v for r in df.collect()]
    assert got == [34.5, 34.0, None, None, None, None, None, pytest.approx(5 / 60)]


def test_event_time_forms(spark):
    # Made-up event times covering every accepted and rejected form.
    rows = [("2023-01-05 13:22:10.123000",), ("2023-01-05 13:22:10",), ("2023-01-05T13:22:10Z",),
            ("2023-13-01 00:00:00",), ("01/05/2023 10:00",), ("NaT",), ("",), (None,),
            ("2023-02-30 00:00:00",), ("2023-01-05 13:22:10.1234567",)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, "t string").select(
            F.date_format(event_ts_from_text("t"), "yyyy-MM-dd HH:mm:ss.SSS", ).alias("v"),
            F.unix_millis(event_ts_from_text("t")).alias("ms"))
        got = [r.ms for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[:3] == [1672924930123, 1672924930000, 1672924930000]
    assert got[3:] == [None] * 7


def test_dedup_is_idempotent_and_keyed(spark, mid_dir):
    once = games.dedup_details(games.inputs.game_details(spark, mid_dir))
    twice = games.dedup_details(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert check_primary_key(once, games.DETAIL_KEY).where(F.col("rows") > 1).count() == 0


def test_fact_key_is_unique(spark, mid_dir):
    fact = games.build_fact(inputs.game_details(spark, mid_dir), inputs.games(spark, mid_dir), keep=("game_id",))
    assert check_primary_key(fact.select(*games.FACT_KEY), games.FACT_KEY).count() == 0


def test_graph_keys_unique_and_no_dangling_edges(spark, mid_dir):
    v = games.graph_vertices_load(spark, mid_dir)
    e = games.graph_edges_load(spark, mid_dir)
    assert v.count() == v.select("identifier", "type").distinct().count()
    key = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
    assert e.count() == e.select(*key).distinct().count()
    players = v.where(F.col("type") == "player").select(F.col("identifier").alias("subject_identifier"))
    assert e.join(players, "subject_identifier", "left_anti").count() == 0


def test_domain_enforcement_fails_the_job(spark):
    from dimforge.operators.graph import enforce_domain

    df = spark.createDataFrame([("plays_in",), ("flies_over",)], "edge_type string")
    with pytest.raises(Exception, match="outside the allowed domain"):
        enforce_domain(df, "edge_type", games.EDGE_TYPES).collect()


def test_strict_checks_fail(spark, mid_dir):
    with pytest.raises(CheckFailed):
        games.game_details_key_check(spark, mid_dir, strict=True)


def test_null_check_counts_all_columns(spark, mid_dir):
    counts = {r.column_name: r.nulls for r in lake.web_events_null_check(spark, mid_dir).collect()}
    assert set(counts) == {"url", "referrer", "user_id", "device_id", "host", "event_time"}
    assert counts["url"] == 0 and counts["host"] == 0


def test_key_check_on_made_up_rows(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (2, None, "c"), (2, None, "c"), (3, 3, "d"),
            (None, None, "e")]
    df = spark.createDataFrame(rows, "g int, p int, v string")
    got = sorted((tuple(r) for r in check_primary_key(df, ["g", "p"]).collect()), key=repr)
    assert got == sorted([(1, 1, 3, 2), (2, None, 2, 1), (None, None, 1, 1)], key=repr)


def test_strict_null_check_fails_on_missing_required(spark):
    from dimforge.operators.checks import check_not_null, require_no_nulls

    # Made-up hits, one without a host.
    df = spark.createDataFrame([("/a", "h"), ("/b", None)], "url string, host string")
    counts = check_not_null(df)
    with pytest.raises(CheckFailed):
        require_no_nulls(counts, ["url", "host"])
    assert require_no_nulls(counts, ["url"]).count() == 2


def test_broadcast_only_below_the_limit(spark, small_dir):
    from dimforge.operators.facts import enrich

    hits = lake.read_web_events(spark, os.path.join(small_dir, "web_events.parquet"))
    devices = spark.read.parquet(os.path.join(small_dir, "devices.parquet"))
    small = enrich(hits, devices, ["device_id"], strategy="broadcast")
    big = enrich(hits, devices, ["device_id"], strategy="broadcast", broadcast_limit=10)
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(small)
    assert "SortMergeJoin" in plan(big) and "BroadcastHashJoin" not in plan(big)
    assert small.count() == big.count()


def test_stored_bytes_sums_the_input_files(spark, small_dir):
    from dimforge.operators.facts import stored_bytes

    path = os.path.join(small_dir, "devices.parquet")
    df = spark.read.parquet(path).select("device_id").distinct()
    assert stored_bytes(df) == os.path.getsize(path)
    assert stored_bytes(spark.range(3)) is None


def test_cube_counts_entities_without_repeating_them(spark):
    """Made-up rows with unknown values, repeats and anonymous ones, against counts by hand in Python."""
    import itertools

    from dimforge.operators.facts import distinct_cube

    rows = [(i % 3 or None, f"h{i % 4}", i * i % 5, i % 7 or None, i) for i in range(200)]
    df = spark.createDataFrame(rows, "d int, h string, t int, who int, n int")
    cube = distinct_cube(df, ["d", "h", "t"], "who", ["n"], out="people")
    want = {}
    for by in itertools.product([True, False], repeat=3):
        for *dims, who, n in rows:
            key = (*by, *[v if kept else None for v, kept in zip(dims, by)])
            total, people = want.setdefault(key, (0, set()))
            want[key] = total + n, people | {who} - {None}
    assert {tuple(r[:6]): (r.n, r.people) for r in cube.collect()} == {k: (n, len(p)) for k, (n, p) in want.items()}
