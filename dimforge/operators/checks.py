"""Constraints as data checks: Parquet tables enforce no keys or domains,
so these jobs find the offending rows and can fail a strict run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(Exception):
    """A strict data check found offending rows."""


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row or have a NULL part, with
    ``rows`` (repeats included) and ``distinct_rows`` (different whole rows).

    Rows are first counted per key (combined map-side).  Only the offending
    keys - normally a sliver of the table - are joined back to compare whole
    rows, so unique keys are never shuffled by all their columns.  Exact
    copies of a hot key combine map-side in both aggregates.
    """
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    offending = (df.groupBy(*keys).agg(F.count("*").alias("rows"))
                 .where((F.col("rows") > 1) | null_part))
    probe = offending.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    suspects = df.join(probe, cond, "left_semi")
    distinct_rows = (suspects.groupBy(*df.columns).agg(F.count("*").alias("__n"))
                     .groupBy(*keys).agg(F.count("*").alias("distinct_rows"))
                     .select(*[F.col(k).alias(f"__k_{k}") for k in keys], "distinct_rows"))
    joined = offending.join(distinct_rows, cond, "inner")
    return joined.select(*keys, "rows", "distinct_rows")


def check_enum(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the domain with their row counts (exact,
    case-sensitive comparison)."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count("*").alias("rows")))


def check_not_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: its NULL count and the table's row count, from a
    single aggregate pass."""
    cols = list(cols or df.columns)
    agg = df.agg(F.count("*").alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(cols)]))
    return agg.select(stacked.alias("__c"), "__rows").select(
        "__c.column_name", "__c.nulls", F.col("__rows").alias("rows"))


def fail_if_any(found: DataFrame, what: str) -> DataFrame:
    """Strict mode: raise when a check returned rows, else pass them on.

    Looks at one row at most, so the check costs one job.
    """
    sample = found.limit(1).collect()
    if sample:
        raise CheckFailed(f"{what}: offending rows found, e.g. {sample[0].asDict()}")
    return found


def require_no_nulls(null_counts: DataFrame, required: Sequence[str]) -> DataFrame:
    """Strict mode for ``check_not_null``: raise when a required column has NULLs."""
    bad = null_counts.where(F.col("column_name").isin(list(required)) & (F.col("nulls") > 0))
    fail_if_any(bad, "required columns with NULLs")
    return null_counts
