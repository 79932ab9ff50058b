"""Visitors of each host from small stored summaries: estimates for rolling
windows, overlaps between weeks, and exact sets over permanent user numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.audiences import (
    daily_sketches,
    exact_members,
    member_bitmaps,
    overlaps,
    rolling_estimates,
    set_sketches,
)
from dimforge.operators.numbering import number_rows
from dimforge.plans import inputs
from dimforge.plans.web_activity import LOAD_END, LOAD_START
from dimforge.session import fresh_folder
from dimforge.sources.tables import PeriodTable
from dimforge.sources.writers import write_append


def _stored(spark: SparkSession, df: DataFrame, path: str, period_col: str) -> DataFrame:
    table = PeriodTable(path, period_col, df.schema)
    table.write_periods(df)
    return table.read(spark)


def host_active_visitors_approx(spark: SparkSession, data_dir: str, path: str | None = None,
                                start: str = LOAD_START, end: str = LOAD_END) -> DataFrame:
    """Daily, weekly and monthly active visitors of each host for every day,
    estimated from one stored sketch for each host and day (0.8% standard error)."""
    path = path or fresh_folder(spark, "host-visitor-sketches")
    sketches = daily_sketches(inputs.known_user_hits(spark, data_dir), ["host"], "event_date", "user_id")
    return rolling_estimates(_stored(spark, sketches, path, "event_date"), ["host"], "event_date", start, end,
                             {"daily_visitors": 1, "weekly_visitors": 7, "monthly_visitors": 30})


def host_weekly_audience_overlap(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Visitors kept, lost and gained between any two weeks (Monday to Sunday)
    of a host, estimated from one stored sketch for each host and week."""
    path = path or fresh_folder(spark, "host-week-sketches")
    hits = inputs.known_user_hits(spark, data_dir).withColumn("week", F.trunc("event_date", "week"))
    stored = _stored(spark, set_sketches(hits, ["host", "week"], "user_id"), path, "week")
    return overlaps(stored, ["host"], "week").select(
        "host", F.col("earlier").alias("earlier_week"), F.col("later").alias("later_week"),
        F.col("kept").alias("kept_visitors"), F.col("lost").alias("lost_visitors"),
        F.col("gained").alias("gained_visitors"))


NUMBERS_DDL = "user_id decimal(38,0), first_date date, user_number bigint"
SETS_DDL = "host string, event_date date, bucket bigint, members binary"


def user_numbers(spark: SparkSession, path: str) -> DataFrame:
    """The stored number of every known user."""
    schema = spark.createDataFrame([], NUMBERS_DDL).schema
    return PeriodTable(f"{path}/user_numbers", "first_date", schema).read(spark)


def host_visitor_sets(spark: SparkSession, path: str) -> DataFrame:
    """The stored visitor bitmaps of every host and day."""
    schema = spark.createDataFrame([], SETS_DDL).schema
    return PeriodTable(f"{path}/host_visitors", "event_date", schema).read(spark)


def load_user_numbers(spark: SparkSession, hits: DataFrame, path: str) -> None:
    """Number the users in ``hits`` that have no number yet, then store the exact
    visitor set of each host and day in ``hits``.

    New users follow the highest number given so far, by their first day in
    ``hits`` and then by id, so loading days one by one or together gives the same
    numbers if days come in order.  Numbers never change, and loading a day
    again adds none.  The numbers are committed before the sets that use them.
    """
    known = user_numbers(spark, path)
    highest = known.agg(F.max("user_number")).first()[0] or 0
    seen = hits.select("host", "event_date", "user_id").distinct()
    users = seen.groupBy("user_id").agg(F.min("event_date").alias("first_date"))
    new = number_rows(users.join(known, "user_id", "left_anti"), ["first_date", "user_id"], "user_number", highest + 1)
    write_append(new.hint("rebalance", "first_date"), f"{path}/user_numbers", ["first_date"])
    numbered = seen.join(user_numbers(spark, path).select("user_id", "user_number"), "user_id")
    schema = spark.createDataFrame([], SETS_DDL).schema
    sets = member_bitmaps(numbered, ["host", "event_date"], "user_number")
    PeriodTable(f"{path}/host_visitors", "event_date", schema).write_periods(sets)


def user_numbers_load(spark: SparkSession, data_dir: str, path: str | None = None,
                      after: dt.date | None = None) -> DataFrame:
    """Give every user a small permanent number and store the visitor sets; all
    days, or those later than ``after``.  Returns the numbers."""
    path = path or fresh_folder(spark, "user-numbers")
    hits = inputs.known_user_hits(spark, data_dir)
    load_user_numbers(spark, hits if after is None else hits.where(F.col("event_date") > F.lit(after)), path)
    return user_numbers(spark, path)


def host_exact_visitors(spark: SparkSession, data_dir: str, path: str | None = None,
                        start: str = LOAD_START, end: str = LOAD_END) -> DataFrame:
    """Exact distinct visitors of each host over any range of days, from the
    stored sets alone; these are built first if ``path`` has none."""
    if path is None:
        path = fresh_folder(spark, "user-numbers")
        user_numbers_load(spark, data_dir, path)
    days = F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return exact_members(host_visitor_sets(spark, path).where(days), ["host"]).select(
        "host", F.col("members").alias("visitors"))
