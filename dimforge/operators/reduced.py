"""Reduced facts: one row per key and month (or year) with one array slot
per day, so long time ranges are scanned as a few rows per key.

Slot ``i`` (1-based) holds the value of ``period_start + i - 1``.  Loads are
written by day offset, so rerunning a day or loading a skipped day later
gives the same arrays, and gaps are zero-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def period_start(day: Column, grain: str) -> Column:
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    return F.trunc(day, grain)


def period_last_day(start: Column, grain: str) -> Column:
    return F.last_day(start) if grain == "month" else F.make_date(F.year(start), F.lit(12), F.lit(31))


# One-argument lambdas only: higher-order functions pass an index to
# two-argument ones.
def _slot_from_map(values: Column, zero: Column):
    return lambda i: F.coalesce(values[i], zero)


def _slot_with_day(previous: Column, offset: Column, value: Column, zero: Column):
    return lambda i: F.when(i == offset, value).otherwise(
        F.coalesce(F.try_element_at(previous, i + 1), zero))


def reduced_backfill(daily: DataFrame, keys: Sequence[str], day_col: str,
                     values: dict[str, Column], end: str, grain: str = "month",
                     start_col: str = "month_start", element_type: str = "float",
                     start: str | None = None,
                     extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Arrays for every (key, period) with data, as day-by-day loading up to
    ``end`` would leave them, in one pass.

    ``daily`` holds one row per key and day; ``values`` name the per-day
    measures, each giving one parallel array.  A period's arrays run from its
    first day to the earlier of its last day and ``end``.  Per key and period
    the (offset, value) entries are collected (bounded by the days in a
    period) and laid out with ``transform`` over the slot offsets.
    ``extra_aggs`` are further aggregates over the same (key, period) group,
    computed in the same pass and kept as columns.
    """
    d_end = _date(end)
    src = daily.where(F.col(day_col) <= d_end)
    if start is not None:
        src = src.where(F.col(day_col) >= _date(start))
    src = src.withColumn(start_col, period_start(F.col(day_col), grain)) \
        .withColumn("__off", F.datediff(F.col(day_col), F.col(start_col)))
    per = src.groupBy(*keys, start_col).agg(*[
        F.map_from_entries(F.collect_list(F.struct(F.col("__off"), expr.cast(element_type))))
        .alias(f"__m_{name}") for name, expr in values.items()],
        *[expr.alias(name) for name, expr in (extra_aggs or {}).items()])
    length = F.datediff(F.least(period_last_day(F.col(start_col), grain), d_end),
                        F.col(start_col)) + 1
    offsets = F.sequence(F.lit(0), length - 1)
    zero = F.lit(0).cast(element_type)
    cols = [*keys, start_col, *(extra_aggs or {})]
    for name in values:
        m = F.col(f"__m_{name}")
        cols.append(F.transform(offsets, _slot_from_map(m, zero)).alias(name))
    return per.select(*cols)


def reduced_step(prev: DataFrame, today: DataFrame, keys: Sequence[str], day: str,
                 values: dict[str, Column], start_col: str = "month_start",
                 element_type: str = "float") -> DataFrame:
    """Load one day into the month's arrays.

    ``prev`` holds the month's arrays (any rows of other months pass through
    unchanged); ``today`` holds one row per key for ``day``.  Each array is
    rewritten by offset: the day's slot takes today's value (0 when the key
    had none), earlier slots are kept, missing slots become 0, and slots
    beyond ``day`` already loaded are kept.  New keys get zeros up to ``day``.
    """
    d = _date(day)
    month = F.trunc(d, "month")
    offset = F.datediff(d, month)
    this_month = prev.where(F.col(start_col) == month)
    other = prev.where(F.col(start_col) != month)
    t = today.select(*keys, *[expr.cast(element_type).alias(f"__t_{n}")
                              for n, expr in values.items()])
    p = this_month.select(*keys, *[F.col(n).alias(f"__p_{n}") for n in values])
    j = p.join(t, list(keys), "full")
    zero = F.lit(0).cast(element_type)
    cols = [*keys, month.alias(start_col)]
    for n in values:
        prev_arr = F.coalesce(F.col(f"__p_{n}"), F.array().cast(f"array<{element_type}>"))
        length = F.greatest(F.size(prev_arr), offset + 1)
        new_val = F.coalesce(F.col(f"__t_{n}"), zero)
        arr = F.transform(F.sequence(F.lit(0), length - 1),
                          _slot_with_day(prev_arr, offset, new_val, zero))
        cols.append(arr.alias(n))
    loaded = j.select(*cols)
    return other.select(*loaded.columns).unionByName(loaded)


def array_rollup(reduced: DataFrame, group_by: Sequence[str], array_col: str,
                 out: str = "total_array", length: int | None = None,
                 count_out: str | None = "users") -> DataFrame:
    """Element-wise sum of arrays across rows; slots missing from shorter
    arrays are ignored, and the result is as long as the longest array.

    With a known maximum ``length`` (31 for months) this is one hash
    aggregate of ``length`` sums, combined map-side, with no explode; an array
    that is longer fails the job.  Without it, arrays of any length are exploded
    with their positions and regrouped.
    """
    if length is not None:
        sums = [F.sum(F.try_element_at(F.col(array_col), F.lit(i + 1)).cast("bigint"))
                for i in range(length)]
        size = F.size(array_col)
        too_long = F.raise_error(F.format_string("an array has %d slots, more than " + str(length), size))
        aggs = [F.array(*sums).alias("__sums"),
                F.max(F.when(size > length, too_long.cast("int")).otherwise(size)).alias("__len")]
        if count_out:
            aggs.append(F.count("*").alias(count_out))
        agg = reduced.groupBy(*group_by).agg(*aggs)
        total = F.slice("__sums", 1, F.col("__len"))
        rest = [count_out] if count_out else []
        return agg.select(*group_by, total.alias(out), *rest)
    exploded = reduced.select(*group_by, F.posexplode_outer(array_col).alias("__pos", "__v"))
    per_slot = exploded.groupBy(*group_by, "__pos").agg(
        F.sum("__v").cast("bigint").alias("__s"), F.count("*").alias("__n"))
    slot = F.when(F.col("__pos").isNotNull(), F.struct("__pos", "__s"))
    aggs = [F.transform(F.sort_array(F.collect_list(slot)), lambda x: x["__s"]).alias(out)]
    if count_out:
        # Every array has a first slot, or a row without a position if it is empty.
        aggs.append(F.sum(F.when(F.coalesce("__pos", F.lit(0)) == 0, F.col("__n"))).alias(count_out))
    return per_slot.groupBy(*group_by).agg(*aggs)


def array_to_daily(reduced: DataFrame, keys: Sequence[str], start_col: str, array_col: str,
                   date_out: str = "event_date", value_out: str = "value") -> DataFrame:
    """One row per slot, dated ``start + position`` (positions from 0)."""
    exploded = reduced.select(*keys, start_col, F.posexplode(array_col).alias("__pos", "__v"))
    return exploded.select(*keys, F.date_add(start_col, F.col("__pos")).alias(date_out),
                           F.col("__v").alias(value_out))


def reduced_by_dimension(reduced: DataFrame, scd: DataFrame, keys: Sequence[str],
                         dims: Sequence[str], start_col: str, array_col: str,
                         valid_from: str, valid_to: str, at: str = "start",
                         grain: str = "month", out: str = "total_array",
                         length: int | None = None) -> DataFrame:
    """Break reduced arrays down by dimension values frozen at a boundary of
    each period: the version of the type-2 dimension valid on the period's
    first day (``at="start"``) or last day (``at="end"``).  Keys without a
    valid version fall under NULL dimension values.

    An equi-join on the keys with the validity range as a residual, then an
    element-wise roll-up per (period, dims).
    """
    boundary = F.col(start_col) if at == "start" else period_last_day(F.col(start_col), grain)
    facts = reduced.withColumn("__at", boundary)
    dim = scd.select(*[F.col(k).alias(f"__d_{k}") for k in keys], *dims,
                     F.col(valid_from).alias("__from"), F.col(valid_to).alias("__to"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__d_{k}")
        cond = c if cond is None else cond & c
    cond = cond & F.col("__at").between(F.col("__from"), F.col("__to"))
    joined = facts.join(dim, cond, "left")
    return array_rollup(joined, [start_col, *dims], array_col, out=out, length=length)
