"""Writers and layout: idempotent partition loads, upserts, bucketed joins,
retention pruning and file statistics."""

import os

from pyspark.sql import functions as F

from dimforge.operators.graph import cooccurrence_totals
from dimforge.sources.writers import (
    file_stats,
    overwrite_partitions,
    retain_recent,
    upsert,
    write_bucketed,
)


def test_partition_overwrite_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("a", "2023-01-01"), ("b", "2023-01-02")], "k string, d string")
    target = os.path.join(scratch, "t")
    overwrite_partitions(df, target, ["d"])
    overwrite_partitions(df.where(F.col("d") == "2023-01-02"), target, ["d"])
    overwrite_partitions(df.where(F.col("d") == "2023-01-02"), target, ["d"])
    got = sorted(tuple(r) for r in spark.read.parquet(target)
                 .select("k", F.col("d").cast("string")).collect())
    assert got == [("a", "2023-01-01"), ("b", "2023-01-02")]


def test_upsert_takes_source_values_including_nulls(spark):
    target = spark.createDataFrame([(1, "x", "keep"), (2, "y", None)], "k int, v string, w string")
    source = spark.createDataFrame([(2, None, "new"), (3, "z", "new")], "k int, v string, w string")
    got = sorted((tuple(r) for r in upsert(target, source, ["k"], ["v"]).collect()), key=repr)
    assert got == [(1, "x", "keep"), (2, None, None), (3, "z", "new")]


def test_bucketed_join_has_no_exchange(spark, scratch):
    left = spark.range(1000).select(F.col("id").alias("g"), (F.col("id") % 7).alias("v"))
    right = spark.range(1000).select(F.col("id").alias("g"), (F.col("id") * 2).alias("w"))
    write_bucketed(left, "bucket_left_t", 4, ["g"], os.path.join(scratch, "l"))
    write_bucketed(right, "bucket_right_t", 4, ["g"], os.path.join(scratch, "r"))
    joined = spark.table("bucket_left_t").join(spark.table("bucket_right_t").hint("merge"), "g")
    plan = joined.agg(F.sum("w"))._jdf.queryExecution().executedPlan().toString()
    joined_plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in joined_plan
    assert joined.count() == 1000 and "SortMergeJoin" in plan


def test_retention_reads_only_the_window(spark, scratch):
    df = spark.createDataFrame([(i, f"2023-01-{i:02d}") for i in range(1, 32)], "v int, d string") \
        .withColumn("d", F.col("d").cast("date"))
    target = os.path.join(scratch, "events")
    overwrite_partitions(df, target, ["d"])
    kept = retain_recent(spark.read.parquet(target), "d", "2023-01-31", 14)
    assert sorted(r.v for r in kept.collect()) == list(range(18, 32))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan


def test_file_stats_counts_files(spark, scratch):
    path = os.path.join(scratch, "f")
    spark.range(100).repartition(3).write.parquet(path)
    stats = file_stats(spark, {"x": path}).collect()[0]
    assert stats.files == 3 and stats.total_bytes > 0


def test_writers_and_scans_round_trip(spark, scratch):
    from dimforge.sources.readers import scan_table
    from dimforge.sources.writers import write_append, write_partitioned, write_sorted

    df = spark.createDataFrame([(i, f"2023-0{1 + i % 3}-1{i % 9}") for i in range(60)],
                               "v int, d string").withColumn("d", F.col("d").cast("date"))
    monthly = os.path.join(scratch, "monthly")
    write_partitioned(df, monthly, "d", grain="month")
    assert sorted(r.d_month.isoformat() for r in spark.read.parquet(monthly)
                  .select("d_month").distinct().collect()) == ["2023-01-01", "2023-02-01",
                                                               "2023-03-01"]
    log = os.path.join(scratch, "log")
    write_append(df, log)
    write_append(df, log)
    assert spark.read.parquet(log).count() == 120
    for scope in ("none", "partition", "global"):
        target = os.path.join(scratch, f"sorted_{scope}")
        write_sorted(df, target, 3, ["d"], ["d", "v"], scope=scope)
        assert spark.read.parquet(target).count() == 60
    got = scan_table(spark, log, columns=["v"], where=F.col("v") < 5)
    assert sorted(r.v for r in got.collect()) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_a_partition_gets_few_files_whatever_the_number_of_tasks(spark, scratch):
    df = spark.range(0, 1000, 1, 10).select("id", (F.col("id") % 3).alias("d"))
    path = os.path.join(scratch, "few")
    overwrite_partitions(df, path, ["d"])
    assert spark.read.parquet(path).count() == 1000
    assert file_stats(spark, {"x": path}).first().files == 3


def test_totals_of_pairs_by_hand(spark):
    """Invented scores: 1 and 2 play together in game 10 and against each other in 11."""
    rows = [(10, 1, "a", 5), (10, 2, "a", None), (11, 1, "a", 7), (11, 2, "b", 4), (12, 3, "a", 9)]
    df = spark.createDataFrame(rows, "game long, player long, team string, pts int")
    got = cooccurrence_totals(df, "game", "player", "team", "pts", "with", "against").collect()
    assert sorted(map(tuple, got)) == [("2", "1", "against", 1, 4, 7), ("2", "1", "with", 1, None, 5)]
