"""A Parquet table partitioned by one period column, as incremental loads
use it: read one period (partition-pruned), replace one or more periods,
and find the periods already complete.

Partition folders appear only when a write job commits (Spark stages the
files first), so a period that is present is complete; a load that died
midway left nothing behind and is simply run again.  A period may also be
complete and empty (no entity existed yet), so loads that resume record the
last period of each commit in a small progress log beside the data
(``_progress``, ignored by readers of the table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class PeriodTable:
    path: str
    period_col: str
    schema: StructType          # full row schema, period column included

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table folder has been written: one file-system call
        through the session's Hadoop configuration, not a listing of the
        table's files."""
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(folder)

    def has_period(self, spark: SparkSession, period) -> bool:
        """Whether one period has been loaded: its partition is there or, for
        a period without rows, its mark in the progress log."""
        def there(path: str) -> bool:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

        if there(f"{self.path}/{self.period_col}={period}"):
            return True
        return there(self.progress_path) and not spark.read.parquet(self.progress_path).where(
            F.col(self.period_col) == F.lit(period)).isEmpty()

    def read_previous(self, spark: SparkSession, previous, is_first: bool) -> DataFrame:
        """The period that a step builds on.  Only the very first period may
        start from nothing; otherwise a missing one stops the load."""
        if not is_first and not self.has_period(spark, previous):
            raise ValueError(f"{self.path} has no period {previous}: load it first")
        return self.read_period(spark, previous)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def read_period(self, spark: SparkSession, period) -> DataFrame:
        """One period; the filter on the partition column prunes the listing
        and the scan to that folder."""
        return self.read(spark).where(F.col(self.period_col) == F.lit(period))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        # Rebalance on the period: adaptive execution groups each period's
        # rows into few files of the advisory size and splits a large period
        # over several tasks, instead of one file per task and period.
        return df.select(*self.schema.fieldNames()).hint("rebalance", self.period_col)

    def write_periods(self, df: DataFrame) -> None:
        """Replace exactly the periods present in ``df``; others stay."""
        (self._laid_out(df).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.period_col)
         .parquet(self.path))

    def replace_all(self, df: DataFrame) -> None:
        (self._laid_out(df).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(self.period_col)
         .parquet(self.path))

    def erase(self, spark: SparkSession, keys: DataFrame) -> list:
        """Remove the rows that agree with a row of ``keys`` on all its columns
        from every period, and return the periods that held any.

        Only those periods are written again; the files of all others stay.  A
        run that was stopped is simply repeated: periods already rewritten hold
        nothing to erase any more.  Keys that the table lacks do no harm.
        """
        on, period = keys.columns, F.col(self.period_col)
        asked = keys.distinct().withColumn("__erased", F.lit(True))
        counts = (self.read(spark).select(*dict.fromkeys([*on, self.period_col])).join(asked, on, "left")
                  .groupBy(self.period_col).agg(F.count("*").alias("rows"), F.count("__erased").alias("erased"))
                  .where("erased > 0").collect())
        some = [r[0] for r in counts if r.erased < r.rows]
        if some:
            self.write_periods(self.read(spark).where(period.isin(some)).join(asked, on, "left_anti"))
        # A period that loses all its rows has none to replace it with: its folder is emptied.
        nothing = spark.createDataFrame([], self.schema).drop(self.period_col)
        for row in counts:
            if row.erased == row.rows:
                nothing.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/{self.period_col}={row[0]}")
        return sorted(r[0] for r in counts)

    @property
    def progress_path(self) -> str:
        return f"{self.path.rstrip('/')}/_progress"

    def mark_complete(self, spark: SparkSession, period) -> None:
        """Record that every period up to ``period`` is loaded (after the
        data commit, so a crash in between only repeats that commit)."""
        field = self.schema[self.period_col]
        spark.createDataFrame([(period,)], StructType([field])).write.mode("append") \
            .parquet(self.progress_path)

    def last_complete(self, spark: SparkSession):
        """The latest loaded period, or ``None`` for a new table.

        The small progress log answers when the table has one; a commit whose
        mark was not written yet is then simply loaded again.  Tables written
        without marks fall back to the newest partition present, which lists
        the table's files.
        """
        if not self.exists(spark):
            return None
        try:
            marks = spark.read.parquet(self.progress_path).agg(
                F.max(self.period_col).alias("m")).collect()[0].m
        except Exception:  # no progress log yet
            marks = None
        if marks is not None:
            return marks
        return self.read(spark).agg(F.max(self.period_col).alias("m")).collect()[0].m


@dataclass(frozen=True)
class BucketedPeriodTable:
    """A catalog table partitioned by period and bucketed (and sorted) on its
    keys, for state that a daily step joins on those keys.

    Reading one period yields rows already hash-partitioned by the keys, so
    the step's join shuffles only the (small) new activity, never the stored
    snapshot.  Choose a power-of-two bucket count no smaller than the shuffle
    partitions of the join.
    """

    name: str
    path: str
    period_col: str
    keys: tuple[str, ...]
    buckets: int
    schema: StructType          # data columns and the period column

    def create(self, spark: SparkSession) -> None:
        data = [f for f in self.schema.fields if f.name != self.period_col]
        period = self.schema[self.period_col]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data, period])
        keys = ", ".join(self.keys)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({self.period_col}) CLUSTERED BY ({keys}) "
                  f"SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    @property
    def column_order(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.period_col] + [
            self.period_col]

    def read_period(self, spark: SparkSession, period) -> DataFrame:
        return spark.table(self.name).where(F.col(self.period_col) == F.lit(period))

    def read_previous(self, spark: SparkSession, previous, is_first: bool) -> DataFrame:
        """The period that a step builds on.  Only the very first period may
        start from nothing; otherwise a missing one stops the load."""
        rows = self.read_period(spark, previous)
        if not is_first and rows.isEmpty():  # loaded without rows, or never loaded
            marks = {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
            if f"loaded.{previous}" not in marks:
                raise ValueError(f"{self.name} has no period {previous}: load it first")
        return rows

    def mark_complete(self, spark: SparkSession, period) -> None:
        """Record in the catalog that a period is loaded, even if it has no rows."""
        spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('loaded.{period}' = 'true')")

    def write_periods(self, df: DataFrame) -> None:
        """Replace exactly the periods present in ``df``.

        Inserting into a catalog table reads the overwrite mode from the
        session (it also decides whether the table may be read by the same
        job), so dynamic mode is set for this insert and restored after it.
        """
        spark = df.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key, None)
        spark.conf.set(key, "dynamic")
        try:
            df.select(*self.column_order).write.mode("overwrite").insertInto(self.name)
        finally:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)
