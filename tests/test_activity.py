import pytest
from pyspark.sql import functions as F

from dimforge.plans import web_activity


def test_step_fold_equals_backfill(spark, small_dir):
    """Folding the daily step over the first days equals the backfill."""
    prev = None
    for day in ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04"]:
        prev = web_activity.users_cumulated_load(spark, small_dir, day, prev=prev)
        prev = prev.checkpoint()
    back = web_activity.users_datelist_backfill(spark, small_dir, "2023-01-04", latest_only=True)
    assert sorted(map(tuple, prev.collect())) == sorted(map(tuple, back.collect()))


def test_bits_round_trip(spark, small_dir):
    """Decoded masks equal the date lists restricted to the last 30 days."""
    dec = web_activity.activity_bits_to_dates(spark, small_dir)
    lists = web_activity.users_datelist_backfill(spark, small_dir, latest_only=True)
    recent = lists.select("user_id", F.filter("dates_active", lambda d: F.datediff("date", d) < 30)
                          .alias("d"))
    got = {r.user_id: list(r.active_dates) for r in dec.collect()}
    want = {r.user_id: list(r.d) for r in recent.collect()}
    assert got == want


def test_rerun_step_is_idempotent(spark, small_dir):
    once = web_activity.hosts_cumulated_load(spark, small_dir, "2023-01-10")
    twice = web_activity.hosts_cumulated_load(spark, small_dir, "2023-01-10", prev=once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
