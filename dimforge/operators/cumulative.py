"""Cumulative dimensions: one row per entity and period holding all history.

Input to both the step and the backfill is a *per-period* frame: one row per
(entity, period) with

* ``__elements`` - the history elements this period adds (an array),
* ``__class``    - the class label the entity gets when active this period,
* the static attribute columns (latest non-NULL value wins).

The step folds one period into the previous snapshot with one full outer
join.  The backfill returns the result of folding every period, in one pass:
each entity's periods are collected once (bounded by the number of periods,
not by row volume), exploded over the snapshot periods and filtered with
higher-order functions - one shuffle, no driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


@dataclass(frozen=True)
class CumulativeSpec:
    """Names of a cumulative dimension's columns."""

    keys: tuple[str, ...]
    period_col: str                    # period column of the per-period frame
    snapshot_col: str                  # period column of the snapshot
    history_col: str                   # array of history elements
    element_type: DataType             # type of one history element
    static: tuple[str, ...] = ()       # attributes: latest non-NULL value
    class_col: str = "class"
    since_col: str | None = None       # periods since last active
    active_col: str = "is_active"


def _empty_history(spec: CumulativeSpec) -> Column:
    return F.array().cast(ArrayType(spec.element_type))


def cumulate_step(prev: DataFrame, per_period: DataFrame, spec: CumulativeSpec,
                  period: int) -> DataFrame:
    """Snapshot ``period - 1`` plus the entities active in ``period``.

    Active entities append this period's elements, take today's non-NULL
    attributes and today's class, and reset periods-since-active to 0.
    Absent entities are carried forward with periods-since-active + 1.
    Written as the ``period`` partition of a table whose ``period - 1``
    partition was read, a rerun replaces that partition and changes nothing.
    """
    p = F.lit(period)
    today = (per_period.where(F.col(spec.period_col) == p)
             .select(*spec.keys, *[F.col(c).alias(f"__t_{c}") for c in spec.static],
                     "__elements", "__class")
             .withColumn("__today", F.lit(True)))
    old = prev.select(*spec.keys, *[F.col(c).alias(f"__p_{c}") for c in spec.static],
                      F.col(spec.history_col).alias("__p_hist"),
                      F.col(spec.class_col).alias("__p_class"),
                      *([F.col(spec.since_col).alias("__p_since")] if spec.since_col else []))
    j = old.join(today, list(spec.keys), "full")
    active = F.coalesce(F.col("__today"), F.lit(False))
    kept = F.coalesce(F.col("__p_hist"), _empty_history(spec))
    history = F.when(active, F.concat(kept, F.col("__elements"))).otherwise(kept)
    cols = [*[F.col(k) for k in spec.keys], p.alias(spec.snapshot_col)]
    cols += [F.coalesce(F.col(f"__t_{c}"), F.col(f"__p_{c}")).alias(c) for c in spec.static]
    cols.append(history.alias(spec.history_col))
    cols.append(F.when(active, F.col("__class")).otherwise(F.col("__p_class")).alias(spec.class_col))
    if spec.since_col:
        cols.append(F.when(active, F.lit(0)).otherwise(F.col("__p_since") + 1)
                    .cast("int").alias(spec.since_col))
    cols.append(active.alias(spec.active_col))
    return j.select(*cols)


def _field_present(name: str):
    # A one-argument lambda: higher-order functions pass an index to two-argument ones.
    return lambda x: x.getField(name).isNotNull()


def cumulate_backfill(per_period: DataFrame, spec: CumulativeSpec, start: int, end: int,
                      latest_only: bool = False, with_history: bool = True,
                      resume_after: int | None = None) -> DataFrame:
    """Every snapshot ``start..end`` (or only ``end``) in one pass.

    Equals folding ``cumulate_step`` from an empty snapshot at ``start - 1``.
    Rows before ``start`` are ignored, as that fold would never see them.
    ``with_history=False`` leaves the history array out entirely, which keeps
    class and activity analyses from collecting every element.
    ``resume_after`` skips snapshots up to and including that period.
    """
    rows = per_period.where(F.col(spec.period_col).between(start, end))
    fields = [F.col(spec.period_col).alias("p"), F.col("__class").alias("c"),
              *[F.col(c).alias(c) for c in spec.static]]
    if with_history:
        fields.insert(1, F.col("__elements").alias("e"))
    per_key = rows.groupBy(*spec.keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("__all"),
        F.min(spec.period_col).alias("__first"))
    snap_period = F.col(spec.snapshot_col)
    if latest_only:
        snaps = per_key.withColumn(spec.snapshot_col, F.lit(end))
    else:
        first = F.col("__first")
        if resume_after is not None:
            first = F.greatest(first, F.lit(resume_after + 1))
        snaps = (per_key.where(first <= F.lit(end))
                 .withColumn(spec.snapshot_col, F.explode(F.sequence(first, F.lit(end)))))
    hist = F.filter("__all", lambda x: x["p"] <= snap_period)
    last = F.try_element_at(hist, F.lit(-1))
    cols = [*[F.col(k) for k in spec.keys], snap_period.cast("int").alias(spec.snapshot_col)]
    for c in spec.static:
        latest = F.try_element_at(F.filter(hist, _field_present(c)), F.lit(-1))
        cols.append(latest[c].alias(c))
    if with_history:
        cols.append(F.flatten(F.transform(hist, lambda x: x["e"])).alias(spec.history_col))
    cols.append(last["c"].alias(spec.class_col))
    if spec.since_col:
        cols.append((snap_period - last["p"]).cast("int").alias(spec.since_col))
    cols.append((last["p"] == snap_period).alias(spec.active_col))
    return snaps.select(*cols)


def period_spine(src: DataFrame, keys: Sequence[str], period_col: str, end: int,
                 start: int | None = None, out: str | None = None,
                 played_col: str | None = "played") -> DataFrame:
    """One row per entity and period from its first period (or ``start``) to
    ``end``, with a flag for periods that have rows.

    Built from each entity's bounded set of periods with ``sequence``, not a
    range join against a calendar.
    """
    out = out or period_col
    per_key = src.groupBy(*keys).agg(F.min(period_col).alias("__first"),
                                     F.collect_set(period_col).alias("__seen"))
    first = F.col("__first") if start is None else F.greatest(F.col("__first"), F.lit(start))
    spine = (per_key.where(first <= F.lit(end))
             .withColumn(out, F.explode(F.sequence(first, F.lit(end)))))
    cols = [*keys, F.col(out).cast("int").alias(out)]
    if played_col:
        cols.append(F.array_contains("__seen", F.col(out)).alias(played_col))
    return spine.select(*cols)


def flatten_history(snapshot: DataFrame, keys: Sequence[str], history_col: str,
                    expand: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per history element (as columns with ``expand``).

    Attributes in ``keep`` ride along at entity grain, so any join of
    attributes happens before the explode and one entity's rows stay
    adjacent in the output.
    """
    exploded = snapshot.select(*keys, *keep, F.explode(history_col).alias("__e"))
    if not expand:
        return exploded
    return exploded.select(*keys, "__e.*", *keep)


def history_ratio(snapshot: DataFrame, history_col: str, field: str,
                  first_out: str = "first_value", last_out: str = "latest_value",
                  out: str = "ratio") -> DataFrame:
    """Latest element's ``field`` over the first element's; a first value of 0
    divides by 1 instead.  NULL when either value is NULL."""
    first = F.try_element_at(F.col(history_col), F.lit(1))[field]
    last = F.try_element_at(F.col(history_col), F.lit(-1))[field]
    ratio = last.cast("double") / F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))
    return (snapshot.withColumn(first_out, first).withColumn(last_out, last)
            .withColumn(out, ratio))


def period_profile(src: DataFrame, period: Column, label: str) -> DataFrame:
    """First, last and number of distinct periods, and the row count."""
    return src.agg(F.min(period).cast("string").alias("min_period"),
                   F.max(period).cast("string").alias("max_period"),
                   F.count_distinct(period).alias("distinct_periods"),
                   F.count("*").alias("rows")).select(F.lit(label).alias("source"), "*")


def running_total(df: DataFrame, keys: Sequence[str], period_col: str, measure: Column,
                  out: str = "total", cumulative_out: str = "cumulative_total") -> DataFrame:
    """Per key and period: the measure's total and its running total.

    Aggregates first (map-side combined), so the window only sorts one row
    per key and period.
    """
    per = df.groupBy(*keys, period_col).agg(measure.alias(out))
    w = (Window.partitionBy(*keys).orderBy(period_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn(cumulative_out, F.sum(out).over(w))


def with_first_day(activity: DataFrame, key: str, date_col: str) -> DataFrame:
    """Distinct days of each key, with the key's first day as ``first_day``."""
    days = activity.where(F.col(key).isNotNull() & F.col(date_col).isNotNull()) \
        .select(key, date_col).distinct()
    return days.withColumn("first_day", F.min(date_col).over(Window.partitionBy(key)))


def retention_curve(activity: DataFrame, key: str, date_col: str, as_of: str) -> DataFrame:
    """Per first active day and number of days since: the keys that began then,
    how many of them were active on that later day, and their share.

    Days on which nobody of a cohort was active are filled in; a cohort's counts
    are bounded by the calendar.
    """
    end = F.lit(as_of).cast("date")
    days = with_first_day(activity.where(F.col(date_col) <= end), key, date_col)
    counts = days.groupBy(F.col("first_day").alias("cohort_date"),
                          F.datediff(date_col, "first_day").alias("days_since")) \
        .agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("days_since", "n"))).alias("active"))
    rows = cohorts.select("cohort_date", "active", F.explode(
        F.sequence(F.lit(0), F.datediff(end, "cohort_date"))).alias("days_since"))
    return rows.select(
        "cohort_date", "days_since", F.col("active")[F.lit(0)].alias("cohort_users"),
        F.coalesce(F.col("active")[F.col("days_since")], F.lit(0)).alias("active_users")) \
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def growth_accounting(activity: DataFrame, key: str, date_col: str) -> DataFrame:
    """Per day: new, returning and active users and cumulative users ever seen.

    Repeats within a day and the per-day counts are combined map-side; the
    final running total runs over one row per day.
    """
    per_day = (with_first_day(activity, key, date_col).groupBy(date_col)
               .agg(F.count_if(F.col(date_col) == F.col("first_day")).alias("new_users"),
                    F.count_if(F.col(date_col) > F.col("first_day")).alias("returning_users")))
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.withColumn("active_users", F.col("new_users") + F.col("returning_users"))
            .withColumn("cumulative_users", F.sum("new_users").over(w)))


def state_transitions(snapshots: DataFrame, keys: Sequence[str], period_col: str,
                      state: str, carry: Sequence[str] = (), period_out: str | None = None
                      ) -> DataFrame:
    """One row per period whose state differs from the entity's previous
    period (compared null-safely); an entity's first period is never a change.
    """
    w = Window.partitionBy(*keys).orderBy(period_col)
    prev_state = F.lag(state, 1).over(w)
    prev_period = F.lag(period_col, 1).over(w)
    marked = (snapshots.withColumn("__prev_state", prev_state)
              .withColumn("__prev_period", prev_period))
    changed = (F.col("__prev_period") == F.col(period_col) - 1) & \
        ~F.col(state).eqNullSafe(F.col("__prev_state"))
    return marked.where(changed).select(
        *keys, F.col(period_col).alias(period_out or period_col), *carry,
        F.col("__prev_state").alias("previous_class"), F.col(state).alias("current_class"))
