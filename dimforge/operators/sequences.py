"""Events in time order: sessions, and what was last known before an event.

A window over all events of a key would put a very busy key into one task.  Here
events are put in order by key and hour or a shorter time; what passes from one to
the next is one small row, so that no task orders more than a key's hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(ts_col: str) -> Column:
    return F.floor(F.unix_seconds(ts_col) / 3600)


def sessionize(events: DataFrame, keys: Sequence[str], ts_col: str, gap_seconds: int,
               parts: bool = False) -> DataFrame:
    """``events`` with ``session_start``: the time of the first event in the
    longest run of its key in which each follows the one before within
    ``gap_seconds``, which is at most an hour.  Keys and times must not be NULL.

    Events of a key in one slot as long as the gap are always in one session, so
    only the first and last time of each slot are put in order.  With ``parts``,
    ``part`` names the slot and ``is_whole`` tells whether the session has no
    other; rows come grouped by key and part, so that summing them up by these
    moves none of them again.
    """
    if not 0 <= gap_seconds <= 3600:
        raise ValueError("the gap is 0 to 3600 seconds")
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(ts_col)
    slotted = events.withColumn("part", micros - F.pmod(micros, F.lit(max(gap, 1))))
    slots = slotted.groupBy(*keys, "part").agg(F.min(ts_col).alias("__first"), F.max(ts_col).alias("__last"))
    by_key = Window.partitionBy(*keys).orderBy("part")

    def apart(before: Column, after: Column) -> Column:
        return F.coalesce(F.unix_micros(after) - F.unix_micros(before) > gap, F.lit(True))

    first, last = F.col("__first"), F.col("__last")
    slots = slots.withColumn("__new", apart(F.lag("__last").over(by_key), first)).select(
        *keys, "part", F.last(F.when(F.col("__new"), first), True).over(
            by_key.rowsBetween(Window.unboundedPreceding, 0)).alias("session_start"),
        (F.col("__new") & apart(last, F.lead("__first").over(by_key))).alias("is_whole"))
    # Each task sorts whole events, so they go to all shuffle partitions, not to a few large ones.
    slotted = slotted.repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "part")
    return slotted.join(slots.hint("merge"), [*keys, "part"]).select(
        *events.columns, "session_start", *(["part", "is_whole"] if parts else []))


def last_known(events: DataFrame, known: DataFrame, keys: Sequence[str], ts_col: str, value_col: str,
               out: str = "known") -> DataFrame:
    """``events`` with ``out``, a struct of ``ts_col`` and ``value_col`` of the
    latest row of ``known`` with the same keys at or before the event, however
    long ago; of several at that time, the smallest value.  It is NULL where
    there is none or a key is NULL.

    Events and known rows are put into one sequence and the last known value is
    carried forward, so an event never meets all of its key's history.
    """
    hour = [*keys, "__hour"]
    complete = F.lit(True)
    for c in keys:
        complete = complete & F.col(c).isNotNull()
    value = F.struct(ts_col, value_col)
    values = known.where(complete).groupBy(*keys, ts_col).agg(F.min(value_col).alias(value_col)).select(
        *keys, _hour(ts_col).alias("__hour"), F.col(ts_col).alias("__at"), value.alias("__value"))
    asked = events.where(complete).select(
        *keys, _hour(ts_col).alias("__hour"), F.col(ts_col).alias("__at"), F.struct(*events.columns).alias("__event"))
    both = values.unionByName(asked, allowMissingColumns=True)
    in_hour = Window.partitionBy(*hour).orderBy("__at", F.col("__event").isNotNull())
    both = both.withColumn("__own", F.last("__value", True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    hours = both.groupBy(*hour).agg(F.max("__value").alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*hour, F.last("__last", True).over(earlier).alias("__before"))
    found = both.where(F.col("__event").isNotNull()).join(hours, hour).select(
        "__event.*", F.coalesce("__own", "__before").alias(out))
    rest = events.where(~complete).select("*", F.lit(None).cast(found.schema[out].dataType).alias(out))
    return found.unionByName(rest)
