"""Microbatch deduplication of repeated event reports.

A batch aggregate holds, per key (and hour): the first and last event time,
the number of reports and a map from reporting location to the earliest
time seen there.  Merging two aggregates is associative and commutative, so
hourly batches roll up into days in any grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import epoch_millis_to_date, epoch_millis_to_ts, hour_start_millis


def _empty_locations() -> Column:
    return F.create_map().cast("map<string,bigint>")


def _location_map(location: Column, first: Column) -> Column:
    """Map from non-NULL locations to their earliest time, built from one
    row per location (so each key appears once)."""
    entries = F.collect_list(F.when(location.isNotNull(), F.struct(location, first)))
    return F.map_from_entries(F.sort_array(entries))


def microbatch_dedup(events: DataFrame, keys: Sequence[str], epoch_col: str,
                     location_col: str, hourly: bool = True) -> DataFrame:
    """First and last time, report count and per-location first time, per
    key and UTC hour (or per key when ``hourly`` is false).

    Two aggregates: per (key, hour, location) first, then per (key, hour).
    The first is combined map-side, so a product reported millions of times
    reaches the shuffle as one row per location, and the location map is
    built from distinct locations only.
    """
    group = list(keys)
    src = events
    if hourly:
        src = src.withColumn("__hour", hour_start_millis(epoch_col))
        group.append("__hour")
    per_loc = src.groupBy(*group, location_col).agg(
        F.min(epoch_col).alias("__first"), F.max(epoch_col).alias("__last"),
        F.count("*").alias("__n"))
    out = per_loc.groupBy(*group).agg(
        F.min("__first").alias("first_event_epoch"), F.max("__last").alias("last_event_epoch"),
        F.sum("__n").alias("num_hits"),
        _location_map(F.col(location_col), F.col("__first")).alias("locations"))
    if hourly:
        out = out.withColumn("window_start", epoch_millis_to_ts("__hour")).drop("__hour")
    return out


def microbatch_merge(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two batch aggregates per key: earliest first time, latest last
    time, summed counts, and location maps merged keeping the earlier time.
    A key in one batch only keeps its values."""
    a = earlier.select(*keys, *[F.col(c).alias(f"__a_{c}") for c in
                                ("first_event_epoch", "last_event_epoch", "num_hits", "locations")])
    b = later.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in
                              ("first_event_epoch", "last_event_epoch", "num_hits", "locations")])
    j = a.join(b, list(keys), "full")
    merged = F.map_zip_with(F.coalesce("__a_locations", _empty_locations()),
                            F.coalesce("__b_locations", _empty_locations()),
                            lambda k, x, y: F.least(x, y))
    return j.select(
        *keys,
        F.least("__a_first_event_epoch", "__b_first_event_epoch").alias("first_event_epoch"),
        F.greatest("__a_last_event_epoch", "__b_last_event_epoch").alias("last_event_epoch"),
        (F.coalesce("__a_num_hits", F.lit(0)) + F.coalesce("__b_num_hits", F.lit(0)))
        .alias("num_hits"),
        merged.alias("locations"))


def microbatch_rollup(batches: DataFrame, keys: Sequence[str], count_out: str | None = None
                      ) -> DataFrame:
    """Merge any number of batch aggregates per key.

    Because the merge is associative, aggregating the union of batches gives
    what a tree of pairwise merges would.  Each batch row is spread over its
    locations (one row when it has none); its count rides on the first of
    them only.  Two aggregates follow - per (key, location), then per key -
    both combined map-side, with no join.
    """
    spread = batches.select(
        *keys, "first_event_epoch", "last_event_epoch", "num_hits",
        F.posexplode_outer("locations").alias("__pos", "__loc", "__t"))
    first_of_row = F.coalesce(F.col("__pos"), F.lit(0)) == 0
    per_loc = spread.groupBy(*keys, "__loc").agg(
        F.min("first_event_epoch").alias("__first"), F.max("last_event_epoch").alias("__last"),
        F.sum(F.when(first_of_row, F.col("num_hits"))).alias("__hits"),
        F.count_if(first_of_row).alias("__rows"), F.min("__t").alias("__t"))
    aggs = [F.min("__first").alias("first_event_epoch"),
            F.max("__last").alias("last_event_epoch"),
            F.sum("__hits").alias("num_hits"),
            _location_map(F.col("__loc"), F.col("__t")).alias("locations")]
    if count_out:
        aggs.append(F.sum("__rows").cast("int").alias(count_out))
    return per_loc.groupBy(*keys).agg(*aggs)


def daily_from_hourly(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll hourly aggregates up to UTC days, counting the hours with rows."""
    with_day = hourly.withColumn("event_date",
                                 epoch_millis_to_date(F.col("first_event_epoch")))
    return microbatch_rollup(with_day, [*keys, "event_date"], count_out="num_hours")
