"""Stored rows kept up to date by the batches of a stream, each counted once.

A batch never changes stored files.  It writes the new state of the periods it
touches into a folder of its own, then enters itself and those periods in a
ledger.  Readers take each period from the latest batch entered for it.  A batch
that comes again after it was entered is passed over; one that was stopped
before that starts over from the same state and writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from dimforge.sources.tables import PeriodTable


@dataclass(frozen=True)
class MergedTable:
    path: str
    period_col: str
    schema: StructType          # full row schema, period column included

    @property
    def _ledger(self) -> PeriodTable:
        fields = [StructField("batch", LongType()), self.schema[self.period_col]]
        return PeriodTable(f"{self.path}/ledger", "batch", StructType(fields))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows after all entered batches, or after those before one of them.

        A list of folders, one for each period, comes to the driver."""
        entries = self._ledger.read(spark).where(F.col(self.period_col).isNotNull())
        if before is not None:
            entries = entries.where(F.col("batch") < before)
        latest = entries.groupBy(self.period_col).agg(F.max("batch").alias("batch")).collect()
        folders = [f"{self.path}/rows/batch={r.batch}/{self.period_col}={r[0]}" for r in latest]
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders)
        return rows.select(*self.schema.fieldNames())

    def merge_batch(self, arrived: DataFrame, batch: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merge ``arrived``, rows like the stored ones, as ``merge(stored, arrived)``.
        Returns whether the batch was new."""
        spark = arrived.sparkSession
        if self._ledger.has_period(spark, batch):
            return False
        periods = [r[0] for r in arrived.select(self.period_col).distinct().collect()]
        own = PeriodTable(f"{self.path}/rows/batch={batch}", self.period_col, self.schema)
        if periods:
            stored = self.read(spark, before=batch).where(F.col(self.period_col).isin(periods))
            own.replace_all(merge(stored, arrived))
        entered = spark.createDataFrame([(batch, p) for p in periods or [None]], self._ledger.schema)
        self._ledger.write_periods(entered)
        return True


def merge_available(stream: DataFrame, table: MergedTable, summarise: Callable[[DataFrame], DataFrame],
                    merge: Callable[[DataFrame, DataFrame], DataFrame], checkpoint: str) -> StreamingQuery:
    """Merge everything available now, batch by batch, and stop.  Run again with
    the same ``checkpoint``, it goes on after the last batch."""
    def each(batch: DataFrame, number: int) -> None:
        # The batch is summarised once; its periods and its rows are both read from that.
        arrived = summarise(batch).persist()
        try:
            table.merge_batch(arrived, number, merge)
        finally:
            arrived.unpersist()

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query
