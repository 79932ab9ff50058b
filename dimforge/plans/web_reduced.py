"""Reduced facts of the web hit log: per-user and per-host arrays of daily
values by month (or year), their roll-ups and daily unpacking, and the
breakdown by the browser a user started the month on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.reduced import (
    array_rollup,
    array_to_daily,
    reduced_backfill,
    reduced_step,
)
from dimforge.operators.facts import left_join_nullable_key
from dimforge.plans import inputs

LOAD_START = "2023-01-01"
AS_OF = "2023-01-31"
SITE_HITS = "site_hits"


def _day_before(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def daily_user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per identified user and UTC day, repeats counted (map-side
    combined), with the day's earliest hit as (time, device missing, device)
    and its latest as (time, device present, device).  Jobs that do not use
    them have them pruned from the plan."""
    return (inputs.known_user_hits(spark, data_dir)
            .groupBy("user_id", F.col("event_date").alias("day"))
            .agg(F.count("*").alias("hits"),
                 F.min(F.struct(F.col("event_ts"), F.col("device_id").isNull().alias("no_device"),
                                F.col("device_id"))).alias("first_hit"),
                 F.max(F.struct(F.col("event_ts"), F.col("device_id").isNotNull().alias("device"),
                                F.col("device_id"))).alias("last_hit")))


def _with_metric(df: DataFrame, array_col: str = "metric_array") -> DataFrame:
    return df.select("user_id", "month_start", F.lit(SITE_HITS).alias("metric_name"), array_col)


def array_metrics_backfill(spark: SparkSession, data_dir: str, end: str = AS_OF) -> DataFrame:
    """Monthly per-user hit arrays for every month up to ``end``, in one pass."""
    arrays = reduced_backfill(daily_user_hits(spark, data_dir), ["user_id"], "day",
                              {"metric_array": F.col("hits")}, end)
    return _with_metric(arrays)


def array_metrics_load(spark: SparkSession, data_dir: str, day: str = AS_OF,
                       prev: DataFrame | None = None) -> DataFrame:
    """Load one day into the monthly per-user hit arrays (an upsert on user,
    month and metric).  ``prev`` is the state after the previous day; when
    it is not given it is rebuilt from the log for the days loaded so far."""
    daily = daily_user_hits(spark, data_dir)
    if prev is None:
        if day <= LOAD_START:
            prev = spark.createDataFrame(
                [], "user_id decimal(38,0), month_start date, metric_name string, "
                    "metric_array array<float>")
        else:
            prev = _with_metric(reduced_backfill(daily, ["user_id"], "day",
                                                 {"metric_array": F.col("hits")},
                                                 _day_before(day), start=LOAD_START))
    others = prev.where(F.col("metric_name") != SITE_HITS)
    mine = prev.where(F.col("metric_name") == SITE_HITS).drop("metric_name")
    today = daily.where(F.col("day") == F.lit(day).cast("date")).select("user_id", "hits")
    loaded = reduced_step(mine, today, ["user_id"], day, {"metric_array": F.col("hits")})
    return others.unionByName(_with_metric(loaded))


def host_activity_reduced_load(spark: SparkSession, data_dir: str, day: str = AS_OF,
                               prev: DataFrame | None = None) -> DataFrame:
    """Load one day into the per-host monthly arrays of daily hits and daily
    distinct visitors (identified users only).  Daily distinct counts stay
    per day; they are never added up into a monthly count."""
    per_host_day = (inputs.known_user_hits(spark, data_dir)
                    .groupBy("host", F.col("event_date").alias("day"), "user_id")
                    .agg(F.count("*").alias("__n"))
                    .groupBy("host", "day")
                    .agg(F.sum("__n").alias("hits"), F.count("*").alias("visitors")))
    values = {"hit_array": F.col("hits"), "unique_visitors": F.col("visitors")}
    if prev is None:
        if day <= LOAD_START:
            prev = spark.createDataFrame(
                [], "host string, month date, hit_array array<int>, unique_visitors array<int>")
        else:
            prev = reduced_backfill(per_host_day, ["host"], "day", values, _day_before(day),
                                    start_col="month", element_type="int", start=LOAD_START)
    today = per_host_day.where(F.col("day") == F.lit(day).cast("date"))
    return reduced_step(prev, today, ["host"], day, values, start_col="month",
                        element_type="int")


def array_metrics_rollup(spark: SparkSession, data_dir: str, end: str = AS_OF) -> DataFrame:
    """Element-wise totals of the monthly arrays per month and metric."""
    reduced = array_metrics_backfill(spark, data_dir, end)
    return array_rollup(reduced, ["month_start", "metric_name"], "metric_array", length=31)


def array_metrics_daily(spark: SparkSession, data_dir: str, end: str = AS_OF) -> DataFrame:
    """The rolled-up monthly arrays as one dated row per day."""
    rolled = array_metrics_rollup(spark, data_dir, end)
    daily = array_to_daily(rolled, ["metric_name"], "month_start", "total_array")
    return daily.select("metric_name", "event_date", F.col("value").cast("bigint"))


def _monthly_hits_by_browser(spark: SparkSession, data_dir: str, end: str,
                             at: str) -> DataFrame:
    """Monthly hit arrays summed per browser frozen at one boundary of each
    user's month (``at`` = "start": the earliest hit, "end": the latest).

    The boundary hit is found in the same aggregation that builds the
    arrays, so the hit log is scanned once; devices are reduced to one
    browser per device before the join, and hits without a device skip it.
    """
    pick = F.min("first_hit") if at == "start" else F.max("last_hit")
    arrays = reduced_backfill(daily_user_hits(spark, data_dir), ["user_id"], "day",
                              {"metric_array": F.col("hits")}, end,
                              extra_aggs={"__hit": pick})
    browser = (inputs.devices(spark, data_dir).groupBy("device_id")
               .agg(F.min("browser_type").alias("browser_type")))
    frozen = left_join_nullable_key(
        arrays.select("month_start", "metric_array", F.col("__hit.device_id").alias("device_id")),
        browser, "device_id", strategy="broadcast")
    return array_rollup(frozen, ["month_start", "browser_type"], "metric_array", out="hit_array", length=31) \
        .select("month_start", "browser_type", "users", "hit_array")


def monthly_hits_by_start_browser(spark: SparkSession, data_dir: str,
                                  end: str = AS_OF) -> DataFrame:
    """Monthly hit arrays per browser frozen at the start of each user's
    month: the device of the earliest hit (ties: smallest device id, NULL
    last; a device with two rows gives the smaller browser); NULL when the
    device is missing or unknown."""
    return _monthly_hits_by_browser(spark, data_dir, end, "start")


def monthly_hits_by_end_browser(spark: SparkSession, data_dir: str,
                                end: str = AS_OF) -> DataFrame:
    """Monthly hit arrays per browser frozen at the end of each user's month
    (or ``end``): the device of the latest hit (ties: a known device over a
    missing one, then the largest device id; a device with two rows gives the
    smaller browser); NULL when the device is missing or unknown."""
    return _monthly_hits_by_browser(spark, data_dir, end, "end")


def monthly_hits_by_type2_browser(spark: SparkSession, data_dir: str, end: str = AS_OF) -> DataFrame:
    """Monthly hit arrays per browser that each user had at the start of the
    month, by the type-2 history of browsers; NULL where none is known.

    Each period is first turned into the month starts that it holds, mostly none
    or one, so that users with a long history don't meet all of it every month.
    """
    arrays = array_metrics_backfill(spark, data_dir, end).select("user_id", "month_start", "metric_array")
    periods = inputs.raw(spark, data_dir, "user_browsers").select(
        F.col("user_id").cast("decimal(38,0)").alias("user_id"), "browser_type", "start_date",
        F.coalesce("end_date", F.lit(end).cast("date")).alias("last"))
    first = F.when(F.trunc("start_date", "month") == F.col("start_date"), F.col("start_date")) \
        .otherwise(F.add_months(F.trunc("start_date", "month"), 1))
    held = periods.withColumn("first", first).where("first <= last").select(
        "user_id", F.struct("start_date", "browser_type").alias("period"),
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start"))
    at_start = held.groupBy("user_id", "month_start").agg(F.max("period").alias("period"))
    frozen = arrays.join(at_start, ["user_id", "month_start"], "left").select(
        "month_start", "metric_array", F.col("period.browser_type").alias("browser_type"))
    return array_rollup(frozen, ["month_start", "browser_type"], "metric_array", out="hit_array", length=31) \
        .select("month_start", "browser_type", "users", "hit_array")


def yearly_site_hits_reduced(spark: SparkSession, data_dir: str, end: str = AS_OF) -> DataFrame:
    """Per user and calendar year, one slot per day up to ``end``."""
    arrays = reduced_backfill(daily_user_hits(spark, data_dir), ["user_id"], "day",
                              {"metric_array": F.col("hits")}, end, grain="year",
                              start_col="year_start")
    return arrays.select("user_id", "year_start", F.lit(SITE_HITS).alias("metric_name"),
                         "metric_array")
