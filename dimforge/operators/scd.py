"""Slowly changing dimensions: types 0, 1, 2 and 3.

Type-2 rows carry inclusive ``start`` and ``end`` periods; the open row ends
at the as-of period and every row is stamped with it, so consecutive loads
chain.  Tracked columns are compared null-safely, and a gap in an entity's
periods ends a streak.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import null_safe_changed


@dataclass(frozen=True)
class Scd2Names:
    start: str = "start_period"
    end: str = "end_period"
    current: str = "current_period"


def _any_changed(tracked: Sequence[str], suffix: str) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | null_safe_changed(F.col(c), F.col(f"{c}{suffix}"))
    return cond


def scd2_backfill(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  period_col: str, as_of: int, carry: Sequence[str] = (),
                  names: Scd2Names = Scd2Names()) -> DataFrame:
    """Gaps and islands: one row per entity and streak of equal tracked values.

    A row starts a streak when any tracked value changed (null-safely) or the
    previous period is missing.  Streaks are numbered by a running sum and
    collapsed to their first and last period.  ``carry`` columns take their
    value from the streak's last period.  The window and the aggregate share
    one hash partitioning on the keys: one exchange in all.
    """
    s = snapshots.where(F.col(period_col) <= as_of)
    w = Window.partitionBy(*keys).orderBy(period_col)
    for c in tracked:
        s = s.withColumn(f"{c}__prev", F.lag(c, 1).over(w))
    prev_period = F.lag(period_col, 1).over(w)
    starts = (prev_period.isNull() | (prev_period != F.col(period_col) - 1)
              | _any_changed(tracked, "__prev"))
    s = s.withColumn("__start", starts.cast("int"))
    s = s.withColumn("__streak", F.sum("__start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    aggs = [F.max(c).alias(c) for c in tracked]
    aggs += [F.max_by(c, period_col).alias(c) for c in carry]
    aggs += [F.min(period_col).alias(names.start), F.max(period_col).alias(names.end)]
    out = s.groupBy(*keys, "__streak").agg(*aggs)
    return out.select(*keys, *carry, *tracked, names.start, names.end,
                      F.lit(as_of).alias(names.current))


def scd2_incremental(prev: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                     tracked: Sequence[str], period: int, carry: Sequence[str] = (),
                     names: Scd2Names = Scd2Names()) -> DataFrame:
    """Advance a type-2 table from ``period - 1`` to ``period``.

    Closed rows pass through.  Open rows meet the new snapshot in one full
    outer join: unchanged rows extend their end (taking the new ``carry``
    values), changed rows stay closed and gain a ``[period, period]`` row,
    absent entities stay closed, and new entities get ``[period, period]``.
    Every row is restamped with ``period``.
    """
    p = F.lit(period)
    value_cols = [*carry, *tracked]
    closed = prev.where(F.col(names.end) < period - 1)
    open_rows = prev.where(F.col(names.end) == period - 1).select(
        *keys, *[F.col(c).alias(f"{c}__old") for c in value_cols],
        F.col(names.start).alias("__old_start"), F.col(names.end).alias("__old_end"))
    new = snapshot.select(*keys, *[F.col(c).alias(f"{c}__new") for c in value_cols]) \
        .withColumn("__present", F.lit(True))
    j = open_rows.join(new, list(keys), "full")
    had_open = F.col("__old_start").isNotNull()
    present = F.coalesce(F.col("__present"), F.lit(False))
    changed = F.lit(False)
    for c in tracked:
        changed = changed | null_safe_changed(F.col(f"{c}__old"), F.col(f"{c}__new"))

    def row(src: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{c}__{src}").alias(c) for c in value_cols],
                        start.alias(names.start), end.alias(names.end))

    old_row = row("old", F.col("__old_start"), F.col("__old_end"))
    extended = row("new", F.col("__old_start"), p)
    fresh = row("new", p, p)
    rows = (F.when(had_open & present & ~changed, F.array(extended))
            .when(had_open & present, F.array(old_row, fresh))
            .when(had_open, F.array(old_row))
            .otherwise(F.array(fresh)))
    advanced = j.select(*keys, F.inline(rows))
    cols = [*keys, *carry, *tracked, names.start, names.end]
    return (closed.select(*cols).unionByName(advanced.select(*cols))
            .withColumn(names.current, p))


def scd2_late_period(history: DataFrame, late: DataFrame, keys: Sequence[str], carried: Sequence[str],
                     active: str, period: int, as_of: int, names: Scd2Names = Scd2Names()) -> DataFrame:
    """A type-2 history as of ``as_of`` after the rows of one past ``period`` arrive.

    ``late`` holds the keys seen in that period with their ``carried`` values,
    which last until the key is next ``active`` (a flag).  The stored intervals of
    those keys are cut around the period and what it carries, and equal neighbours
    joined again: an interval can split, two can become one, and a history can
    start earlier or be new.  Other keys keep their rows; neither their
    intervals nor any source rows are needed.  Delivering a period again changes
    nothing.
    """
    if period > as_of:
        raise ValueError(f"period {period} is later than the history, which ends at {as_of}")
    start, end, values = F.col(names.start), F.col(names.end), [*carried, active]
    late = late.select(*keys, *carried).dropDuplicates(list(keys))
    own = history.join(late.select(*keys), list(keys), "left_semi")
    next_active = F.min(F.when(F.col(active) & (end > period), F.greatest(start, F.lit(period + 1))))
    until = own.groupBy(*keys).agg(next_active.alias("__next"))
    late = late.join(until, list(keys), "left").withColumn("__next", F.coalesce("__next", F.lit(as_of + 1)))

    def piece(first: Column, last: Column, is_active: Column) -> Column:
        return F.struct(*[F.col(c) for c in carried], is_active.alias(active),
                        first.cast("int").alias(names.start), last.cast("int").alias(names.end))

    arrived = late.select(*keys, F.inline(F.array(
        piece(F.lit(period), F.lit(period), F.lit(True)),
        piece(F.lit(period + 1), F.col("__next") - 1, F.lit(False)))))
    around = own.join(late.select(*keys, "__next"), list(keys)).select(*keys, F.inline(F.array(
        piece(start, F.least(end, F.lit(period - 1)), F.col(active)),
        piece(F.greatest(start, F.col("__next")), end, F.col(active)))))
    pieces = arrived.unionByName(around).where(start <= end)

    w = Window.partitionBy(*keys).orderBy(names.start)
    previous = F.lag(F.struct(*values)).over(w)
    pieces = pieces.withColumn("__new", (previous.isNull() | ~previous.eqNullSafe(F.struct(*values))).cast("int"))
    pieces = pieces.withColumn("__streak", F.sum("__new").over(w))
    joined = pieces.groupBy(*keys, "__streak").agg(
        *[F.first(c).alias(c) for c in values], F.min(names.start).alias(names.start),
        F.max(names.end).alias(names.end)).withColumn(names.current, F.lit(as_of))
    rest = history.join(late.select(*keys), list(keys), "left_anti")
    return rest.unionByName(joined.select(*history.columns))


def scd2_open_ended(scd: DataFrame, as_of: int, names: Scd2Names = Scd2Names(),
                    sentinel: int | None = None, current_flag: str = "is_current") -> DataFrame:
    """Mark rows still open at ``as_of`` as current and show their end as
    ``sentinel`` (NULL by default) instead of the as-of period."""
    is_open = F.col(names.end) == as_of
    return (scd.withColumn(current_flag, is_open)
            .withColumn(names.end, F.when(is_open, F.lit(sentinel)).otherwise(F.col(names.end))
                        .cast("int")))


def scd2_as_of_join(facts: DataFrame, scd: DataFrame, keys: Sequence[str], period_col: str,
                    columns: Sequence[str], names: Scd2Names = Scd2Names(),
                    how: str = "left") -> DataFrame:
    """Attach the dimension version valid at each fact's period.

    An equi-join on the keys with the range as a residual condition, so it
    plans as a sort-merge (or broadcast) join, never a nested loop; adaptive
    execution splits a skewed key on the fact side.
    """
    dim = scd.select(*[F.col(k).alias(f"__d_{k}") for k in keys],
                     *[F.col(c).alias(f"__d_{c}") for c in columns],
                     F.col(names.start).alias("__d_start"), F.col(names.end).alias("__d_end"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__d_{k}")
        cond = c if cond is None else cond & c
    cond = cond & F.col(period_col).between(F.col("__d_start"), F.col("__d_end"))
    j = facts.join(dim, cond, how)
    return j.select(*facts.columns, *[F.col(f"__d_{c}").alias(c) for c in columns])


def scd0_fixed(changes: DataFrame, keys: Sequence[str], cols: Sequence[str],
               order_by: str, order_out: str | None = None) -> DataFrame:
    """Type 0: each attribute as first recorded.  The smallest ``order_by``
    row wins; a hash aggregate, so a hot key is combined map-side."""
    first = F.min(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in cols]))
    out = changes.groupBy(*keys).agg(first.alias("__r"))
    return out.select(*keys, F.col("__r.__o").alias(order_out or order_by),
                      *[F.col(f"__r.{c}").alias(c) for c in cols])


def scd1_latest(changes: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: str,
                as_of: int | None = None, order_out: str | None = None) -> DataFrame:
    """Type 1: each attribute as of the latest row at or before ``as_of``,
    NULLs included; rows after ``as_of`` cannot change the result."""
    src = changes if as_of is None else changes.where(F.col(order_by) <= as_of)
    last = F.max(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in cols]))
    out = src.groupBy(*keys).agg(last.alias("__r"))
    return out.select(*keys, F.col("__r.__o").alias(order_out or order_by),
                      *[F.col(f"__r.{c}").alias(c) for c in cols])


def scd3_current_prior(changes: DataFrame, keys: Sequence[str], col: str, order_by: str,
                       prefix: str | None = None) -> DataFrame:
    """Type 3: current value with the previous and the original one.

    A change is a row whose value differs null-safely from the row before.
    ``previous`` is the value just before the latest change (NULL if it never
    changed); ``changes`` counts changes; ``changed_in`` is the order value
    of the latest change.
    """
    prefix = prefix or col
    w = Window.partitionBy(*keys).orderBy(order_by)
    marked = (changes.withColumn("__before", F.lag(col, 1).over(w))
              .withColumn("__has_before", F.lag(F.lit(1), 1).over(w).isNotNull()))
    is_change = F.col("__has_before") & null_safe_changed(F.col(col), F.col("__before"))
    marked = marked.withColumn("__change", is_change)
    agg = marked.groupBy(*keys).agg(
        F.max_by(col, order_by).alias(f"current_{prefix}"),
        F.max_by(F.when(F.col("__change"), F.struct(F.col("__before").alias("v"))),
                 F.when(F.col("__change"), F.col(order_by))).alias("__prev"),
        F.min_by(col, order_by).alias(f"original_{prefix}"),
        F.count_if("__change").cast("int").alias("changes"),
        F.max(F.when(F.col("__change"), F.col(order_by))).alias("changed_in"))
    return agg.select(*keys, f"current_{prefix}", F.col("__prev.v").alias(f"previous_{prefix}"),
                      f"original_{prefix}", "changes", F.col("changed_in").cast("int"))
