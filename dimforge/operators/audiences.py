"""Stored summaries of who was there, from which any range of days is answered
without the events.

* HyperLogLog sketches estimate the distinct members of any union.
* Theta sketches also estimate who is in both or in one of two sets.
* Bitmaps over permanent member numbers give exact unions.

All three are combined map-side, so a key with a large share of the events
reaches the exchange as one small row for each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of a HyperLogLog sketch's slots: 0.8% standard error in at most 16 KB.
HLL_SLOTS = 14
#: log2 of the members a theta sketch keeps: 1.1% of the union in at most 64 KB.
THETA_MEMBERS = 13


def daily_sketches(events: DataFrame, keys: Sequence[str], day_col: str, member_col: str,
                   out: str = "visitors") -> DataFrame:
    """One HyperLogLog sketch of the members of each key and day."""
    member = F.col(member_col).cast("string")
    return events.groupBy(*keys, day_col).agg(F.hll_sketch_agg(member, HLL_SLOTS).alias(out))


def range_estimate(sketches: DataFrame, keys: Sequence[str], day_col: str, start: str, end: str,
                   sketch_col: str = "visitors") -> DataFrame:
    """Estimated distinct members of each key over any range of days, as ``members``."""
    inside = sketches.where(F.col(day_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return inside.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias("members"))


def _estimate(days: Column, sketch_col: str) -> Column:
    merged = F.aggregate(days, F.get(days, F.lit(0))[sketch_col], lambda known, day: F.hll_union(known, day[sketch_col]))
    return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("long")


def rolling_estimates(sketches: DataFrame, keys: Sequence[str], day_col: str, start: str, end: str,
                      windows: dict[str, int], sketch_col: str = "visitors") -> DataFrame:
    """For each key and day from ``start`` to ``end``, the estimated distinct
    members of the last so many days, one column for each of ``windows``.  Days
    whose longest window is empty have no row.

    A key's sketches, at most one a day, meet once and answer all its windows.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    longest = max(windows.values())
    near = sketches.where(F.col(day_col).between(F.date_sub(first, longest - 1), last))
    held = near.groupBy(*keys).agg(F.collect_list(F.struct(F.col(day_col).alias("day"), sketch_col)).alias("__days"))
    each = held.withColumn(day_col, F.explode(F.sequence(first, last)))

    def within(days: int) -> Column:
        return F.filter("__days", lambda d: (d["day"] <= F.col(day_col)) & (d["day"] > F.date_sub(F.col(day_col), days)))

    return each.where(F.size(within(longest)) > 0).select(
        *keys, day_col, *[_estimate(within(days), sketch_col).alias(name) for name, days in windows.items()])


def set_sketches(events: DataFrame, keys: Sequence[str], member_col: str, out: str = "visitors") -> DataFrame:
    """One theta sketch of the members of each key."""
    member = F.col(member_col).cast("string")
    return events.groupBy(*keys).agg(F.theta_sketch_agg(member, THETA_MEMBERS).alias(out))


def overlaps(sketches: DataFrame, keys: Sequence[str], period_col: str, sketch_col: str = "visitors") -> DataFrame:
    """``kept``, ``lost`` and ``gained`` members between any two periods of a
    key, named ``earlier`` and ``later``.  Periods are pairs of the calendar, so
    their number doesn't grow with the events."""
    a = sketches.select(*keys, F.col(period_col).alias("earlier"), F.col(sketch_col).alias("__a"))
    b = sketches.select(*keys, F.col(period_col).alias("later"), F.col(sketch_col).alias("__b"))
    pairs = a.join(b, list(keys)).where("earlier < later")
    return pairs.select(*keys, "earlier", "later",
                        F.theta_sketch_estimate(F.theta_intersection("__a", "__b")).alias("kept"),
                        F.theta_sketch_estimate(F.theta_difference("__a", "__b")).alias("lost"),
                        F.theta_sketch_estimate(F.theta_difference("__b", "__a")).alias("gained"))


def member_bitmaps(events: DataFrame, keys: Sequence[str], number_col: str) -> DataFrame:
    """The exact set of each key's members as bitmaps of their permanent numbers:
    ``bucket`` and ``members``, 32,768 numbers in each row."""
    return events.groupBy(*keys, F.bitmap_bucket_number(number_col).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number_col)).alias("members"))


def exact_members(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact number of distinct ``members`` of each key over all its bitmaps;
    choose the days by filtering them first."""
    union = bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("members").alias("members"))
    return union.groupBy(*keys).agg(F.sum(F.bitmap_count("members")).alias("members"))
