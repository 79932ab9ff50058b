"""Fact building and aggregation: deduplication, enrichment, flags and
measures, daily aggregates, skew-aware aggregation, sampling and the
additivity and existence analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import contains_flag, mmss_to_minutes


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first under ``order_by``.

    ``order_by`` must be a total order within a key for the result to be
    repeatable.  Planned as a window group limit: each map task keeps only
    its first row per key before the shuffle, so a key repeated millions of
    times does not reach one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
            .drop("__rank"))


def all_columns_ascending(df: DataFrame) -> list[Column]:
    """Every column in table order, ascending with NULLs last: a total order
    that makes ``dedup`` keep the same row whatever the input order."""
    return [F.col(c).asc_nulls_last() for c in df.columns]


def extract_flags(df: DataFrame, text_col: str, codes: dict[str, str]) -> DataFrame:
    """Boolean columns from case-sensitive substrings of a free-text column."""
    out = df
    for name, code in codes.items():
        out = out.withColumn(name, contains_flag(text_col, code))
    return out


def normalize_duration(df: DataFrame, col: str, out: str) -> DataFrame:
    """Fractional minutes from 'm:s' or bare minutes; anything else is NULL."""
    return df.withColumn(out, mmss_to_minutes(col))


def conditional_rate(df: DataFrame, keys: Sequence[str], condition: Column,
                     total: str = "rows", matching: str = "matching",
                     rate: str = "rate") -> DataFrame:
    """Per key: rows, rows meeting ``condition`` and their share (0-1)."""
    out = df.groupBy(*keys).agg(F.count("*").alias(total),
                                F.count_if(condition).alias(matching))
    return out.withColumn(rate, F.col(matching) / F.col(total))


def stored_bytes(df: DataFrame) -> int | None:
    """Bytes stored in the files ``df`` reads: an upper bound on its size as
    stored, since projections, filters and aggregates only shrink it.

    Lists the input files and sums their lengths through the binary-file
    source, which reads no file contents.  ``None`` when ``df`` does not come
    from files alone.
    """
    files = df.inputFiles()
    if not files:
        return None
    lengths = df.sparkSession.read.format("binaryFile").load(list(files)).agg(F.sum("length"))
    return int(lengths.first()[0] or 0)


#: Largest stored size of a dimension that is broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024


def enrich(facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
           strategy: str | None = None, broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join facts to a dimension.

    ``strategy``: ``None`` lets the optimizer choose from statistics at run
    time (adaptive execution broadcasts only below its threshold);
    ``"broadcast"`` broadcasts ``dim`` when the files it reads hold at most
    ``broadcast_limit`` bytes and otherwise falls back to a sort-merge join
    (when the size cannot be bounded, the choice is left to the optimizer);
    ``"merge"`` always shuffles both sides and merges.
    """
    if strategy == "broadcast":
        size = stored_bytes(dim)
        if size is not None:
            dim = F.broadcast(dim) if size <= broadcast_limit else dim.hint("merge")
    elif strategy == "merge":
        dim = dim.hint("merge")
    elif strategy is not None:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return facts.join(dim, list(on), how)


def left_join_nullable_key(facts: DataFrame, dim: DataFrame, key: str,
                           strategy: str | None = None) -> DataFrame:
    """Left join on a key that is often NULL.

    Rows with a NULL key cannot match, yet a plain join would hash them all
    to one shuffle partition.  They skip the join and are added back with
    NULL dimension columns.  Nothing is hashed when ``strategy`` is
    ``"broadcast"`` and the dimension is small enough for it (see ``enrich``);
    the facts are then joined whole, in one scan.
    """
    if strategy == "broadcast":
        size = stored_bytes(dim)
        if size is not None and size <= BROADCAST_BYTES:
            return facts.join(F.broadcast(dim), key, "left")
        strategy = None if size is None else "merge"
    extra = [c for c in dim.columns if c != key]
    matched = enrich(facts.where(F.col(key).isNotNull()), dim, [key], "left", strategy)
    unmatched = facts.where(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in extra])
    return matched.unionByName(unmatched)


def daily_aggregate(events: DataFrame, keys: Sequence[str], day_col: str, visitor_col: str
                    ) -> DataFrame:
    """Per key and day: hits, exact distinct visitors and the sorted visitor list.

    Rows are first reduced to distinct (keys, day, visitor) with their hit
    counts (map-side combined), so a heavy visitor is one row per day before
    the per-day collect.
    """
    per_visitor = events.groupBy(*keys, day_col, visitor_col).agg(F.count("*").alias("__hits"))
    return per_visitor.groupBy(*keys, day_col).agg(
        F.sum("__hits").alias("hits"),
        F.count("*").alias("unique_visitors"),
        F.sort_array(F.collect_list(visitor_col)).alias("visitors"))


def salted_aggregate(df: DataFrame, keys: Sequence[str], sums: dict[str, Column],
                     salt_by: Sequence[str], n: int = 32) -> DataFrame:
    """Two-stage sum for keys that may hold a large share of all rows.

    Rows get a salt from a hash of ``salt_by`` columns; the first stage sums
    per (key, salt), spreading a hot key over ``n`` tasks, the second per key.
    Only decomposable sums are allowed (an average travels as sum and count),
    and integer sums keep the result independent of how rows are spread.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(n))
    first = df.withColumn("__salt", salt).groupBy(*keys, "__salt").agg(
        *[expr.alias(name) for name, expr in sums.items()])
    return first.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])


def skew_profile(counts: DataFrame, value_col: str, approx: bool = False,
                 accuracy: int = 10_000) -> DataFrame:
    """Box-plot quartiles of a per-key count and the outlier fence Q3 + 1.5 IQR.

    Exact quartiles interpolate linearly between order statistics; their
    aggregation buffer holds one entry per distinct count value, which stays
    small however many keys there are.  ``approx`` uses a quantile sketch of
    relative rank error ``1 / accuracy``.
    """
    if approx:
        q = F.percentile_approx(value_col, [0.25, 0.75], accuracy)
    else:
        q = F.percentile(value_col, F.array(F.lit(0.25), F.lit(0.75)))
    # A scalar subquery: computed once, then read by every row as a constant.
    quartiles = counts.agg(q.alias("__q")).scalar()
    out = (counts.withColumn("q1", quartiles[0].cast("double"))
           .withColumn("q3", quartiles[1].cast("double")))
    out = out.withColumn("threshold", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    return out.withColumn("is_outlier", F.col(value_col) > F.col("threshold"))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """All rows of a repeatable sample of keys.

    A key is in when a seeded 64-bit hash of it falls below ``fraction`` of
    the hash range, so reruns, input order and partitioning give the same
    sample.  NULL keys are never sampled.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(1_000_000))
    return df.where(F.col(key).isNotNull() & (bucket < F.lit(int(round(fraction * 1_000_000)))))


def additivity_check(df: DataFrame, period_col: str, dimension: str, entity: str) -> DataFrame:
    """Per period: true distinct entities against the sum of per-value
    distinct entities.  The excess shows the metric is not additive.

    One grouping-sets aggregate computes both levels over distinct
    (period, dimension, entity) rows.
    """
    distinct = df.select(period_col, dimension, entity).distinct()
    levels = distinct.groupingSets(
        [[F.col(period_col), F.col(dimension)], [F.col(period_col)]], period_col, dimension
    ).agg(F.count_distinct(entity).alias("__users"), F.grouping(dimension).alias("__level"))
    per_period = levels.groupBy(period_col).agg(
        F.sum(F.when(F.col("__level") == 1, F.col("__users"))).alias("distinct_users"),
        F.sum(F.when(F.col("__level") == 0, F.col("__users"))).alias("sum_by_type"))
    return (per_period.withColumn("overcount", F.col("sum_by_type") - F.col("distinct_users"))
            .withColumn("is_additive", F.col("overcount") == 0))


def distinct_cube(df: DataFrame, dims: Sequence[str], entity: str, sums: Sequence[str],
                  out: str = "entities") -> DataFrame:
    """Sums and exact distinct entities at every combination of ``dims``.

    Returns ``by_<dim>`` (whether a row is of one value of that column, not a
    subtotal), ``dims``, ``sums`` and ``out``.  All rows of an entity meet once
    and are marked where they are its first in a group of a level.  The marks are
    added up like any other measure, so only the small table of all combinations
    is repeated for the levels, not the entities.
    """
    rows = df.groupBy(*dims, entity).agg(*[F.sum(c).alias(c) for c in sums])
    # Each task sorts its rows in several orders, so they go to all shuffle partitions, not to a few large ones.
    rows = rows.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), entity)
    k = len(dims)
    levels = [[c for i, c in enumerate(dims) if not n >> (k - 1 - i) & 1] for n in range(2 ** k)]  # as grouping_id()
    # Levels that begin the same order of columns need one sort.
    turns = [[*dims[i:], *dims[:i]] for i in range(k)]
    orders = [next((t for t in turns if set(t[:len(own)]) == set(own)), [*own, *(c for c in dims if c not in own)])
              for own in levels]
    known = F.col(entity).isNotNull()
    for n in sorted(range(2 ** k), key=lambda n: (orders[n] != turns[0], orders[n], len(levels[n]))):
        split = len(levels[n])
        if split < k:  # else every row is the first
            group = Window.partitionBy(entity, *orders[n][:split]).orderBy(*orders[n][split:])
            rows = rows.withColumn(f"__{n}", (known & (F.row_number().over(group) == 1)).cast("int"))
        else:
            rows = rows.withColumn(f"__{n}", known.cast("int"))
    marks = [f"__{n}" for n in range(2 ** k)]
    table = rows.groupBy(*dims).agg(*[F.sum(c).alias(c) for c in [*sums, *marks]])
    return table.cube(*dims).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in dims], *[F.sum(c).alias(c) for c in sums],
        F.grouping_id().cast("int").alias("__level"), F.array(*[F.sum(c) for c in marks]).alias("__marks")).select(
        *[f"by_{c}" for c in dims], *dims, *sums, F.get("__marks", F.col("__level")).alias(out))


def existence_dimensions(events: DataFrame, key: str, day_col: str,
                         conditions: dict[str, Column], as_of: str) -> DataFrame:
    """Per key as of a day: active that day and days since last active, and
    per named condition whether it ever held, held that day, and days since."""
    d = F.lit(as_of).cast("date")
    src = events.where(F.col(day_col) <= d)
    aggs = [F.max(day_col).alias("__last")]
    for name, cond in conditions.items():
        aggs.append(F.max(F.when(cond, F.col(day_col))).alias(f"__last_{name}"))
    out = src.groupBy(key).agg(*aggs)
    cols = [F.col(key), (F.col("__last") == d).alias("active_today"),
            F.datediff(d, F.col("__last")).alias("days_since_active")]
    for name in conditions:
        last = F.col(f"__last_{name}")
        cols += [last.isNotNull().alias(f"ever_{name}"),
                 F.coalesce(last == d, F.lit(False)).alias(f"{name}_today"),
                 F.datediff(d, last).alias(f"days_since_{name}")]
    return out.select(*cols)
