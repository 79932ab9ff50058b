"""Sessions, identified hits, forecasts and season tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimforge.operators.sequences import last_known, sessionize
from dimforge.plans import games, inputs, reference_sql, web_visits
from tests.oracle import assert_same, duckdb_over


@pytest.mark.parametrize("job,module", [("web_sessions_load", web_visits), ("anonymous_hits_identified", web_visits),
                                        ("team_season_standings", games)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs(spark, data_root, job, module, folder):
    path = os.path.join(data_root, folder)
    assert_same(getattr(module, job)(spark, path), duckdb_over(path), reference_sql.statement(job))


def test_sessions_across_hours(spark):
    """Made-up times in minutes: runs pass whole hours, and 30 minutes is still the same session."""
    start = dt.datetime(2023, 1, 1, 23, 50)
    minutes = {"a": [0, 30, 60, 91, 121, 500], "b": [9, 9, 70], "c": list(range(0, 700, 25))}
    rows = [(k, start + dt.timedelta(minutes=m)) for k, own in minutes.items() for m in own]
    done = sessionize(spark.createDataFrame(rows, "who string, ts timestamp"), ["who"], "ts", 1800)
    got = sorted((r.who, int((r.ts - start).total_seconds() / 60), int((r.session_start - start).total_seconds() / 60))
                 for r in done.collect())
    first = {"a": [0, 0, 0, 91, 91, 500], "b": [9, 9, 70], "c": [0] * 28}
    assert got == sorted((k, m, f) for k in minutes for m, f in zip(minutes[k], first[k]))


def test_events_are_moved_once_to_be_summed_up_by_session(spark):
    """Made-up events at whole minutes, some of them repeated; a session can have several parts."""
    minutes = [("a", 0), ("a", 0), ("a", 29), ("a", 45), ("a", 76), ("b", 31), ("b", 59)]
    events = spark.createDataFrame(minutes, "who string, minute int").withColumn(
        "ts", F.timestamp_seconds(F.col("minute") * 60))
    done = sessionize(events, ["who"], "ts", 1800, parts=True).distinct()
    sums = done.groupBy("who", "part", "session_start", "is_whole").agg(
        F.count("*").alias("n"), F.count_distinct("minute").alias("minutes"))
    # One exchange for the events, three for the first and last times of their parts.
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    got = sorted((r.who, int(r.session_start.timestamp()) // 60, r.is_whole, r.n, r.minutes) for r in sums.collect())
    assert got == [("a", 0, False, 1, 1), ("a", 0, False, 2, 2), ("a", 76, True, 1, 1), ("b", 31, True, 2, 2)]


def test_last_known_value_is_carried_over_hours(spark):
    """A made-up key with 10,000 values; events between them, before all and long after."""
    known = spark.range(10_000).select(F.lit("k").alias("key"), F.timestamp_seconds(F.col("id") * 97 + 1000).alias("ts"),
                                       F.col("id").alias("value"))
    known = known.unionByName(known.where("value < 3").withColumn("value", F.col("value") + 100))
    times = [0, 1000, 1096, 1097, 500_000, 5_000_000]
    asked = spark.createDataFrame([("k", t) for t in times] + [(None, 2000), ("x", 2000)], "key string, at long") \
        .withColumn("ts", F.timestamp_seconds("at"))
    plan = last_known(asked, known, ["key"], "ts", "value")
    got = {(r.key, r.at): r.known and r.known.value for r in plan.collect()}
    want = {("k", t): min((t - 1000) // 97, 9999) if t >= 1000 else None for t in times}
    assert got == want | {(None, 2000): None, ("x", 2000): None}


def test_forecast_beats_one_share_for_all(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    rows = {r.user_id: r for r in web_visits.user_next_day_forecast(spark, path).collect()}
    hits = inputs.known_user_hits(spark, path)
    known = hits.where("event_date <= '2023-01-30'").groupBy("user_id").agg(F.count_distinct("event_date")).collect()
    assert {i: r.active_days for i, r in rows.items()} == dict(map(tuple, known))
    came = {r[0] for r in hits.where("event_date = '2023-01-31'").select("user_id").distinct().collect()}
    share = len(came & rows.keys()) / len(rows)
    error = sum((r.p_active - (i in came)) ** 2 for i, r in rows.items()) / len(rows)
    assert all(0 <= r.p_active <= 1 for r in rows.values()) and error < 0.97 * share * (1 - share)
