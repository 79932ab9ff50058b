"""Loading the web hit log into lake tables: typed ingest with a quarantine,
retention, the enriched (device-joined) events table and its layouts, CSV
ingest, the hit stream, and data checks over the raw log."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import event_ts_from_text, utc_date
from dimforge.operators.checks import check_not_null, require_no_nulls
from dimforge.operators.facts import left_join_nullable_key
from dimforge.session import fresh_folder
from dimforge.sources.readers import scan_csv, stream_path, table_path
from dimforge.sources.schemas import DEVICES, WEB_EVENTS, WEB_EVENTS_TYPED, all_text
from dimforge.sources.writers import file_stats, overwrite_partitions, retain_recent
from dimforge.streaming.jobs import dedup_stream, run_available

TYPED_COLUMNS = WEB_EVENTS_TYPED.fieldNames()
REQUIRED = ("url", "host")


def read_web_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw hits read with the declared schema; nothing is inferred."""
    return spark.read.schema(WEB_EVENTS).parquet(path)


def split_readable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows with a reason) from raw hits.

    A row is rejected when its event time is NULL or not a valid UTC time in
    one of the accepted forms; rejected rows are kept unchanged.
    """
    parsed = (raw.withColumn("event_ts", event_ts_from_text("event_time"))
              .withColumn("event_date", utc_date("event_ts")))
    typed = parsed.where(F.col("event_ts").isNotNull()).select(*TYPED_COLUMNS)
    reason = F.when(F.col("event_time").isNull(), F.lit("missing event_time")) \
        .otherwise(F.lit("unreadable event_time"))
    rejected = parsed.where(F.col("event_ts").isNull()).select(
        *WEB_EVENTS.fieldNames(), reason.alias("reason"))
    return typed, rejected


def ingest_web_events(spark: SparkSession, source: str, target: str, quarantine: str) -> None:
    """Typed hits to ``target`` partitioned by event date (only the dates
    present are replaced, so rerunning a day rewrites that day alone);
    rejected rows to ``quarantine``, with their reason, in a partition for the
    source, which a rerun replaces."""
    typed, rejected = split_readable(read_web_events(spark, source))
    overwrite_partitions(typed, target, ["event_date"])
    rejected.write.mode("overwrite").parquet(f"{quarantine}/source={quote(source, safe='')}")


def read_typed_events(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(WEB_EVENTS_TYPED).parquet(target).select(*TYPED_COLUMNS)


def web_events_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Load the raw hit log into a typed, day-partitioned table and return it."""
    if target is None or quarantine is None:
        root = fresh_folder(spark, "web-events")
        target = target or f"{root}/typed"
        quarantine = quarantine or f"{root}/quarantine"
    ingest_web_events(spark, table_path(data_dir, "web_events"), target, quarantine)
    return read_typed_events(spark, target)


def _drop_partition_dirs(spark: SparkSession, table: str, column: str, keep_from: str) -> list[str]:
    """Delete ``column=value`` folders older than ``keep_from`` under a table
    this job wrote itself in the same run.  Uses the cluster's file system."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dropped = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            value = name.split("=", 1)[1]
            if value < keep_from:
                fs.delete(status.getPath(), True)
                dropped.append(value)
    return dropped


def web_events_retention(spark: SparkSession, data_dir: str, as_of: str = "2023-01-31",
                         days: int = 14) -> DataFrame:
    """Load the typed table, drop its days older than the ``days``-day window
    ending at ``as_of``, and return the window.

    The read filters on the partition column, so only partitions inside the
    window are listed and scanned.
    """
    import datetime as dt

    root = fresh_folder(spark, "retention")
    target = f"{root}/typed"
    ingest_web_events(spark, table_path(data_dir, "web_events"), target, f"{root}/quarantine")
    keep_from = (dt.date.fromisoformat(as_of) - dt.timedelta(days=days - 1)).isoformat()
    _drop_partition_dirs(spark, target, "event_date", keep_from)
    return retain_recent(read_typed_events(spark, target), "event_date", as_of, days)


# --- enriched events ----------------------------------------------------------------

def enrich_events(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Hits left-joined to device rows, with UTC event time and day.

    Hits without a device id cannot match, so they skip the join and are
    added back with NULL device columns; they never pile up in the one
    shuffle partition that NULL keys would hash to.  The device table is
    broadcast when its size estimate allows (hits then stay in place), else
    both sides are shuffled and merged.  A device with two rows gives two
    output rows.
    """
    dev = devices.select("device_id", F.col("browser_type").alias("browser_family"),
                         F.col("os_type").alias("os_family"),
                         F.col("device_type").alias("device_family"))
    both = left_join_nullable_key(hits, dev, "device_id", strategy="broadcast") \
        .withColumn("__ts", event_ts_from_text("event_time"))
    return both.select("url", "referrer", "browser_family", "os_family", "device_family", "host",
                       F.col("__ts").alias("event_time"), utc_date("__ts").alias("event_date"))


LAKE_SORT = ("event_date", "host", "browser_family")


def load_enriched_events(spark: SparkSession, enriched: DataFrame, table: str, location: str,
                         sort: bool = True) -> None:
    """Create the database and table if missing and overwrite it with
    ``enriched``, partitioned by event day.

    Sorted layout: rows are range-partitioned and sorted by (event_date, host,
    browser_family), so each file holds a contiguous, sorted run that Parquet
    encodes compactly.  A hash of the url ends the range key, so a host with
    half of a day's hits is spread over several tasks.
    """
    from dimforge.sources.writers import create_table

    ddl = ("url string, referrer string, browser_family string, os_family string, "
           "device_family string, host string, event_time timestamp, event_date date")
    create_table(spark, table, ddl, location, partition_by=["event_date"],
                 database_location=f"{location.rstrip('/')}_database")
    out = enriched
    if sort:
        out = enriched.repartitionByRange(*LAKE_SORT, F.xxhash64("url")) \
            .sortWithinPartitions(*LAKE_SORT)
    cols = [c for c in enriched.columns if c != "event_date"] + ["event_date"]
    (out.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .insertInto(table))


def events_devices_lake_load(spark: SparkSession, data_dir: str, table: str | None = None,
                             location: str | None = None) -> DataFrame:
    """Enriched events written to a partitioned, sorted lake table; returns it."""
    root = fresh_folder(spark, "lake")
    location = location or f"{root}/events_enriched"
    table = table or f"lake_{root.rstrip('/').rsplit('-', 1)[-1]}.events_enriched"
    hits = read_web_events(spark, table_path(data_dir, "web_events"))
    devices = spark.read.schema(DEVICES).parquet(table_path(data_dir, "devices"))
    load_enriched_events(spark, enrich_events(hits, devices), table, location)
    return spark.table(table).select("url", "referrer", "browser_family", "os_family",
                                     "device_family", "host", "event_time", "event_date")


def sorted_layout_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bytes and file counts of the enriched events table written
    sorted and unsorted (same rows, same partitioning by day)."""
    root = fresh_folder(spark, "layouts")
    hits = read_web_events(spark, table_path(data_dir, "web_events"))
    devices = spark.read.schema(DEVICES).parquet(table_path(data_dir, "devices"))
    enriched = enrich_events(hits, devices)
    tag = root.rstrip("/").rsplit("-", 1)[-1]
    tables = {}
    for label, sort in (("sorted", True), ("unsorted", False)):
        name = f"lake_{tag}.events_{label}"
        load_enriched_events(spark, enriched, name, f"{root}/{label}", sort=sort)
        tables[label] = f"{root}/{label}"
    return file_stats(spark, tables)


# --- CSV ingest -----------------------------------------------------------------

def read_events_csv(spark: SparkSession, hits_path: str, devices_path: str,
                    line_breaks: bool | None = None) -> DataFrame:
    """Hits and devices from headered CSV (all text, no inference), typed and
    left-joined on device_id.

    Empty fields read as NULL.  A user_id that is not a whole number fails
    the job when it is read.  Files without line breaks inside fields are read
    by several tasks if they are large; ``line_breaks`` tells what is known of all
    files, which saves looking for them.
    """
    def empty_to_null(df):
        return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])

    hits = empty_to_null(scan_csv(spark, hits_path, all_text(WEB_EVENTS), line_breaks))
    devices = empty_to_null(scan_csv(spark, devices_path, all_text(DEVICES), line_breaks))
    uid = F.col("user_id")
    checked = F.when(uid.isNull() | uid.rlike(r"^-?\d+$"), uid.cast("decimal(38,0)")).otherwise(
        F.raise_error(F.concat(F.lit("user_id is not a whole number: "), uid)).cast(
            "decimal(38,0)"))
    typed = hits.withColumn("user_id", checked)
    dev = devices.select("device_id", "browser_type", "os_type", "device_type")
    return left_join_nullable_key(typed, dev, "device_id", strategy="broadcast").select(
        "url", "referrer", "user_id", "device_id", "host", "event_time",
        "browser_type", "os_type", "device_type")


# --- stream -------------------------------------------------------------------------

def web_events_stream(spark: SparkSession, path: str, max_files: int = 100) -> DataFrame:
    """Hits read as a file stream with the declared schema from the files at
    ``path``, a folder or a pattern; rows whose event time is missing or
    unreadable are dropped."""
    stream = spark.readStream.schema(WEB_EVENTS).option("maxFilesPerTrigger", max_files).parquet(path)
    return (stream.withColumn("event_ts", event_ts_from_text("event_time"))
            .where(F.col("event_ts").isNotNull())
            .select("url", "referrer", "user_id", "device_id", "host", "event_ts"))


def web_events_stream_dedup(spark: SparkSession, data_dir: str, output: str | None = None,
                            checkpoint: str | None = None, delay: str = "1 hour") -> DataFrame:
    """Stream the hit log, drop repeats within ``delay`` of event time and
    append unique hits to ``output``; rerunning with the same checkpoint
    continues where the last run stopped.  Returns the output folder's rows.
    """
    if output is None or checkpoint is None:
        root = fresh_folder(spark, "hit-stream")
        output = output or f"{root}/output"
        checkpoint = checkpoint or f"{root}/checkpoint"
    hits = web_events_stream(spark, stream_path(data_dir, "web_events"))
    unique = dedup_stream(hits, hits.columns, "event_ts", delay)
    run_available(unique, output, checkpoint)
    return spark.read.parquet(output).select(
        "url", "referrer", "user_id", "device_id", "host", "event_ts")


# --- checks -------------------------------------------------------------------------

def web_events_null_check(spark: SparkSession, data_dir: str, strict: bool = True
                          ) -> DataFrame:
    """NULL counts per column of the raw hit log.  The job fails when a
    required column (url, host) has any; ``strict=False`` only reports."""
    counts = check_not_null(read_web_events(spark, table_path(data_dir, "web_events")))
    return require_no_nulls(counts, REQUIRED) if strict else counts
