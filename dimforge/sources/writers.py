"""Sinks and table layout: append, overwrite, partition overwrite, upsert,
sorted and bucketed writes, and file statistics of written tables.

Only these functions (and the streaming ones) write.  Targets are folder paths
or catalog table names given by the caller; nothing here deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_append(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_overwrite(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``target``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def overwrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str]) -> None:
    """Idempotent load: replace exactly the partitions present in ``df``.

    Other partitions are left alone, so rerunning a day rewrites that day only.
    An empty ``df`` replaces nothing.  Rows are gathered by partition first, so
    a partition gets few files of the advisory size, not one from every task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(target))


def write_partitioned(df: DataFrame, target: str, date_col: str, grain: str = "day",
                      mode: str = "overwrite") -> None:
    """Partition by the day, month or year of a date column."""
    part = {"day": F.col(date_col), "month": F.trunc(date_col, "month"),
            "year": F.year(date_col)}[grain]
    name = f"{date_col}_{grain}" if grain != "day" else date_col
    out = df if grain == "day" else df.withColumn(name, part)
    writer = out.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(name).parquet(target)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str]) -> DataFrame:
    """Rows of ``target`` with ``source`` merged in on ``keys``.

    New keys are inserted; on a key match ``update_cols`` come from the source,
    NULLs included; other target rows are kept.  Source keys must be unique.
    Returns the merged rows; write them with ``overwrite_partitions`` to keep
    the load idempotent.
    """
    src = source.withColumn("__in_source", F.lit(True))
    tgt = target.withColumn("__in_target", F.lit(True))
    joined = tgt.alias("t").join(src.alias("s"), list(keys), "full")
    in_source = F.col("s.__in_source").isNotNull()
    in_target = F.col("t.__in_target").isNotNull()
    cols = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in update_cols:
            cols.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*cols)


def layout_sorted(df: DataFrame, n: int | None, distribute_by: Sequence[str] = (),
                  sort_by: Sequence[str | Column] = (), scope: str = "partition") -> DataFrame:
    """Cluster rows so Parquet's run-length and dictionary encodings bite.

    ``scope``: ``none`` only redistributes, ``partition`` sorts inside each
    task (no extra exchange), ``global`` range-partitions and sorts the whole
    table (one range exchange).
    """
    out = df
    if distribute_by:
        out = out.repartition(n, *distribute_by) if n else out.repartition(*distribute_by)
    elif n:
        out = out.repartition(n)
    if scope == "partition" and sort_by:
        out = out.sortWithinPartitions(*sort_by)
    elif scope == "global" and sort_by:
        out = out.orderBy(*sort_by)
    elif scope not in ("none", "partition", "global"):
        raise ValueError(f"unknown scope {scope!r}")
    return out


def write_sorted(df: DataFrame, target: str, n: int | None, distribute_by: Sequence[str] = (),
                 sort_by: Sequence[str | Column] = (), scope: str = "partition",
                 partition_by: Sequence[str] = ()) -> None:
    write_overwrite(layout_sorted(df, n, distribute_by, sort_by, scope), target, partition_by)


def create_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                 partition_by: Sequence[str] = (), replace: bool = False,
                 database_location: str | None = None) -> None:
    """Create the database and a Parquet table if missing; drop and recreate
    on request.  ``database_location`` places a new database's folder (by
    default the session's warehouse folder)."""
    if "." in name:
        database = name.split(".")[0]
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet"
              f"{parts} LOCATION '{location}'")


def write_bucketed(df: DataFrame, table: str, n: int, keys: Sequence[str],
                   location: str, sort: bool = True) -> None:
    """Save ``df`` as a catalog table bucketed (and sorted) on ``keys``.

    ``n`` must be a power of two so tables of different bucket counts can
    still be joined by coalescing buckets.  Each bucket is one file per task;
    repartitioning on the keys first keeps that to one file per bucket.
    """
    if n <= 0 or n & (n - 1):
        raise ValueError("bucket count must be a power of two")
    writer = (df.repartition(n, *keys).write.mode("overwrite").format("parquet")
              .option("path", location).bucketBy(n, *keys))
    if sort:
        writer = writer.sortBy(*keys)
    writer.saveAsTable(table)


def file_stats(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Stored bytes and number of Parquet files per labelled table folder.

    Files are listed and not opened: there is one record for each file, however
    many rows the table has.
    """
    parts = []
    for label, path in tables.items():
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .option("pathGlobFilter", "*.parquet").load(path).select("length"))
        parts.append(files.agg(F.sum("length").cast("long").alias("total_bytes"),
                               F.count("*").alias("files"))
                     .select(F.lit(label).alias("layout"), "total_bytes", "files"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retain_recent(df: DataFrame, date_col: str, as_of: str, days: int) -> DataFrame:
    """Rows dated within the ``days`` days ending at ``as_of``.

    On a table partitioned by ``date_col`` this filter prunes partitions, so
    only the window is read.
    """
    end = F.lit(as_of).cast("date")
    return df.where(F.col(date_col).between(F.date_sub(end, days - 1), end))
