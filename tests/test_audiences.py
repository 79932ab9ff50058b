"""Stored visitor summaries against exact sets, and erasure of users from stored snapshots."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dimforge.operators.audiences import daily_sketches, range_estimate
from dimforge.plans import audiences, inputs, loads, reference_sql
from dimforge.sources.tables import PeriodTable
from tests.oracle import assert_same, duckdb_over, rows_of_spark


@pytest.fixture(scope="module")
def seen(spark, mid_dir):
    """Exact visitors by host and day."""
    sets = defaultdict(set)
    for r in inputs.known_user_hits(spark, mid_dir).select("host", "event_date", "user_id").distinct().collect():
        sets[r.host, r.event_date].add(r.user_id)
    return sets


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def members(sets, host, last, days):
    return len(set().union(*(sets.get((host, last - dt.timedelta(n)), ()) for n in range(days))))


def test_active_visitors(spark, mid_dir, seen):
    rows = audiences.host_active_visitors_approx(spark, mid_dir).collect()
    january = [dt.date(2023, 1, 1) + dt.timedelta(n) for n in range(31)]
    want = {(h, d) for h, _ in seen for d in january if members(seen, h, d, 30)}
    assert {(r.host, r.event_date) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        for days, estimate in ((1, r.daily_visitors), (7, r.weekly_visitors), (30, r.monthly_visitors)):
            assert close(estimate, members(seen, r.host, r.event_date, days))


def test_sketches_of_many_members(spark):
    """Made-up log: one host has 60,000 visitors, each on two of ten days."""
    log = spark.range(120_000).select(
        F.lit("a").alias("host"), (F.col("id") % 60_000).alias("user"),
        F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 10).cast("int")).alias("day"))
    stored = daily_sketches(log, ["host"], "day", "user")
    for start, end, exact in (("2023-01-01", "2023-01-10", 60_000), ("2023-01-03", "2023-01-04", 12_000)):
        assert close(range_estimate(stored, ["host"], "day", start, end).first().members, exact)


def test_weekly_overlap(spark, mid_dir, seen):
    weeks = defaultdict(set)
    for (host, day), users in seen.items():
        weeks[host, day - dt.timedelta(day.weekday())] |= users
    want = {(h, a, b) for (h, a), (g, b) in combinations(sorted(weeks), 2) if h == g}
    rows = audiences.host_weekly_audience_overlap(spark, mid_dir).collect()
    assert {(r.host, r.earlier_week, r.later_week) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        a, b = weeks[r.host, r.earlier_week], weeks[r.host, r.later_week]
        for estimate, exact in ((r.kept_visitors, a & b), (r.lost_visitors, a - b), (r.gained_visitors, b - a)):
            assert close(estimate, len(exact), len(a | b))


def test_user_numbers(spark, small_dir, scratch):
    statement = reference_sql.statement("user_numbers_load")
    at_once = os.path.join(scratch, "once")
    assert_same(audiences.user_numbers_load(spark, small_dir, at_once), duckdb_over(small_dir), statement)
    # In three parts, the second of them twice.
    hits, parts = inputs.known_user_hits(spark, small_dir), os.path.join(scratch, "parts")
    before = {}
    for start, end in (("2022-12-01", "2023-01-02"), ("2023-01-03", "2023-01-09"), ("2023-01-03", "2023-01-09"),
                       ("2023-01-10", "2023-02-01")):
        audiences.load_user_numbers(spark, hits.where(F.col("event_date").between(start, end)), parts)
        numbers = {r.user_id: r.user_number for r in audiences.user_numbers(spark, parts).collect()}
        assert before.items() <= numbers.items()
        before = numbers
    assert_same(audiences.user_numbers(spark, parts), duckdb_over(small_dir), statement)
    sets = [rows_of_spark(audiences.host_visitor_sets(spark, p)) for p in (at_once, parts)]
    assert sets[0] == sets[1]


def test_exact_visitors_of_any_range(spark, mid_dir, scratch, seen):
    audiences.user_numbers_load(spark, mid_dir, scratch)
    for start, end in (("2023-01-05", "2023-01-05"), ("2023-01-05", "2023-01-20"), ("2022-12-01", "2023-02-01")):
        want = defaultdict(set)
        for (host, day), users in seen.items():
            if start <= day.isoformat() <= end:
                want[host] |= users
        got = audiences.host_exact_visitors(spark, mid_dir, scratch, start, end).collect()
        assert {r.host: r.visitors for r in got} == {h: len(u) for h, u in want.items()}


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_erasure_rewrites_only_what_it_must(spark, scratch):
    """Users made up for this test: day 1 has a, b; day 2 a, b; day 3 b; day 4 a alone."""
    days = [dt.date(2023, 1, n) for n in (1, 2, 3, 4)]
    rows = [(u, d) for d, users in zip(days, ("ab", "ab", "b", "a")) for u in users]
    df = spark.createDataFrame(rows, "user_id string, day date")
    table = PeriodTable(os.path.join(scratch, "t"), "day", df.schema)
    table.write_periods(df)
    before = files(table.path)
    asked = spark.createDataFrame([("a",), ("a",), ("nobody",), (None,)], "user_id string")
    assert table.erase(spark, asked) == [days[0], days[1], days[3]]
    assert sorted(map(tuple, table.read(spark).collect())) == [("b", d) for d in days[:3]]
    after = files(table.path)
    kept = {f for f in before if "2023-01-03" in f}
    assert kept and {f for f in before if after.get(f) == before[f]} == kept
    assert table.erase(spark, asked) == [] and files(table.path) == after
    # Stopped halfway: one day was rewritten, the others still hold the user.
    table.write_periods(df.where("day != '2023-01-01'"))
    assert table.erase(spark, asked) == [days[1], days[3]]
    assert table.read(spark).where("user_id = 'a'").isEmpty()


def test_users_erasure(spark, small_dir, scratch):
    path = os.path.join(scratch, "users")
    done = loads.users_cumulated_erasure(spark, small_dir, path)
    assert_same(done, duckdb_over(small_dir), reference_sql.statement("users_cumulated_erasure"))
    before = files(path)
    loads.users_cumulated_erasure(spark, small_dir, path)
    assert files(path) == before
