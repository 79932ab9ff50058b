"""Lake loads: quarantine of unreadable hits, replacing overwrites, the
bucketed join plan and retention of the typed table."""

import os

from pyspark.sql import functions as F

from dimforge.plans import games, lake


def test_ingest_quarantines_unreadable_rows(spark, small_dir, scratch):
    typed = lake.web_events_ingest(spark, small_dir, os.path.join(scratch, "typed"),
                                   os.path.join(scratch, "quarantine"))
    raw = spark.read.parquet(os.path.join(small_dir, "web_events.parquet"))
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    loaded = typed.count()
    assert loaded + bad.count() == raw.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing event_time", "unreadable event_time"}
    assert bad.where(F.col("event_time").isNull()).count() == \
        bad.where(F.col("reason") == "missing event_time").count()
    # Rerunning replaces the same day partitions instead of adding rows.
    again = lake.web_events_ingest(spark, small_dir, os.path.join(scratch, "typed"),
                                   os.path.join(scratch, "quarantine2"))
    assert again.count() == loaded


def test_lake_overwrite_replaces_table(spark, small_dir, scratch):
    location = os.path.join(scratch, "lake")
    first = lake.events_devices_lake_load(spark, small_dir, "lake_test.events_a", location).count()
    second = lake.events_devices_lake_load(spark, small_dir, "lake_test.events_a", location).count()
    assert first == second > 0


def test_bucketed_join_reads_both_tables_in_place(spark, small_dir, scratch):
    df = games.bucketed_game_join(spark, small_dir, buckets=4, location=os.path.join(scratch, "b"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert df.count() > 0


def test_retention_keeps_the_window(spark, small_dir):
    kept = lake.web_events_retention(spark, small_dir)
    dates = {r.event_date.isoformat() for r in kept.select("event_date").distinct().collect()}
    assert dates and min(dates) >= "2023-01-18" and max(dates) <= "2023-01-31"


def test_sorted_layout_file_stats_reports_both_layouts(spark, small_dir):
    stats = {r.layout: r for r in lake.sorted_layout_file_stats(spark, small_dir).collect()}
    assert set(stats) == {"sorted", "unsorted"}
    assert all(r.total_bytes > 0 and r.files > 0 for r in stats.values())
