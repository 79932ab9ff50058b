"""Physical plans: no Python evaluation anywhere, filters pushed to the
scan, and the encoding steps add no shuffle."""

import importlib
import pkgutil

import pytest

import dimforge.plans


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_masks_are_a_plain_hash_aggregate(spark, small_dir):
    """Masks are combined in one hash aggregate over the scan, without lists."""
    from dimforge.plans import web_activity

    plan = _plan(web_activity.user_activity_bits(spark, small_dir))
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
    assert "ObjectHashAggregate" not in plan and "collect" not in plan


def test_repeats_go_before_date_lists_are_collected(spark, small_dir):
    from dimforge.plans import web_activity

    plan = _plan(web_activity.users_datelist_backfill(spark, small_dir))
    collected = plan.index("partial_collect_list")
    assert "HashAggregate(keys=[user_id" in plan[collected:] and "collect_set" not in plan


def test_a_hot_host_and_day_is_sorted_by_several_tasks(spark, scratch):
    """Made-up hits: all but a few are of one host on one day."""
    import os

    from dimforge.plans import lake

    hits = spark.range(20_000).selectExpr(
        "concat('/page/', id) AS url", "'' AS referrer", "'a' AS browser_family", "'b' AS os_family",
        "'c' AS device_family", "if(id < 50, 'small', 'hot') AS host",
        "timestamp'2023-01-05 00:00:00' AS event_time", "date'2023-01-05' AS event_date")
    table = f"lake_{os.path.basename(scratch).replace('-', '_')}.hits"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lake.load_enriched_events(spark, hits, table, os.path.join(scratch, "hits"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.table(table).where("host = 'hot'").selectExpr("input_file_name() AS f").distinct()
    assert files.count() > 4


def test_every_plan_module_imports():
    for mod in pkgutil.iter_modules(dimforge.plans.__path__):
        importlib.import_module(f"dimforge.plans.{mod.name}")


def _job(name):
    for mod in pkgutil.iter_modules(dimforge.plans.__path__):
        fn = getattr(importlib.import_module(f"dimforge.plans.{mod.name}"), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


WRITING = {"web_events_ingest", "web_events_retention", "events_devices_lake_load",
           "bucketed_game_join"}


def test_scd2_backfill_needs_one_exchange(spark, scratch):
    """The lag/running-sum window and the streak aggregate share one hash
    partitioning on the entity key."""
    import os

    from dimforge.operators.scd import scd2_backfill

    path = os.path.join(scratch, "snaps")
    spark.range(200).selectExpr("cast(id % 17 as string) as k", "cast(id % 11 as int) as period",
                                "if(id % 3 = 0, 'a', 'b') as cls") \
        .dropDuplicates(["k", "period"]).write.parquet(path)
    scd = scd2_backfill(spark.read.parquet(path), ["k"], ["cls"], "period", 10)
    plan = _plan(scd)
    assert plan.count("Exchange hashpartitioning") == 1
