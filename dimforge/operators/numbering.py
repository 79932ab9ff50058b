"""Numbers without gaps for the rows of a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import fresh_folder

#: Spark's row ids hold the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str | Column], column: str, first: int = 1) -> DataFrame:
    """``df`` with ``column``: each row's place by ``order``, counted from ``first``.

    The sorted rows are written once to the session's shared folder, so a lost
    executor can't change their places.  Only the number of rows of each
    partition comes to the driver; no task sees more than its own partition,
    as it would with a window over the whole table.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "numbered")
    placed = df.sort(*order).withColumn(column, F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    part = F.shiftright(column, PLACE_BITS)
    before, counted = [], first
    for row in placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).sort("part").collect():
        before.append((row.part, counted))
        counted += row.rows
    starts = F.broadcast(spark.createDataFrame(before, "__part long, __before long"))
    place = F.col(column).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(starts, part == F.col("__part")).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("__before") + place).alias(column))
