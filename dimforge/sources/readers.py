"""Scans: Parquet tables, headered CSV, JSON lines and JDBC range reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(df_or_spark, source: str | None = None, columns: Sequence[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Projection and filter over a table.

    Takes a ``DataFrame`` or ``(spark, path)``.  The filter and projection are
    left to Catalyst, so they reach the Parquet reader as pushed filters and a
    pruned read schema.
    """
    if isinstance(df_or_spark, SparkSession):
        df = df_or_spark.read.parquet(source)
    else:
        df = df_or_spark
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def stream_path(data_dir: str, name: str) -> str:
    """Pattern for reading one table as a stream, be it a file or a folder of
    part files.  Streams take folders or patterns only, so the last letters are
    written as a pattern that nothing but the table itself matches."""
    return f"{data_dir.rstrip('/')}/{name}.[p]arquet"


#: One CSV field, quoted or without any quote, and lines that are whole records by themselves.
_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
_WHOLE_LINE = rf"^(?!\s+\z){_FIELD}(?:,{_FIELD})*+\r?\z"


def _files_with_line_breaks(spark: SparkSession, path: str) -> list[str]:
    """CSV files with a line that isn't surely a record of its own."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return [r[0] for r in lines.where(F.col("value").rlike(r'["\r]|^\s+\z') & ~F.col("value").rlike(_WHOLE_LINE))
            .select("_metadata.file_path").distinct().collect()]


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             line_breaks: bool | None = True) -> DataFrame:
    """Headered CSV.  Every column is text unless a schema is given; empty
    fields read as NULL.  No type inference either way.  Quoted fields can hold
    separators, line breaks and doubled quotes.  A file whose fields can hold
    line breaks is one task; where they can't, ``line_breaks=False`` lets Spark
    split large files.  With ``None`` all lines are looked at first, and only the
    files that need it are kept whole."""
    if line_breaks is None:
        whole, file = _files_with_line_breaks(spark, path), F.col("_metadata.file_path")
        split = scan_csv(spark, path, schema, line_breaks=False)
        if not whole:
            return split
        return split.where(~file.isin(whole)).unionByName(scan_csv(spark, path, schema).where(file.isin(whole)))
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("escape", '"').option("multiLine", line_breaks)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType,
              corrupt_column: str | None = None) -> DataFrame:
    """JSON lines with a declared schema.

    With ``corrupt_column`` the schema gets an extra text column that holds
    lines failing to parse (``PERMISSIVE`` mode), so they can be counted and
    written aside instead of failing the job.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if corrupt_column:
        schema = StructType(list(schema.fields)).add(corrupt_column, "string")
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).json(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, split_by: str,
              lower: int, upper: int, partitions: int,
              properties: dict | None = None) -> DataFrame:
    """A relational table read in ``partitions`` parallel key ranges.

    Each task reads one stride of ``split_by`` between ``lower`` and
    ``upper``; rows outside the bounds still land in the first or last range.
    """
    return spark.read.jdbc(url=url, table=table, column=split_by, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
