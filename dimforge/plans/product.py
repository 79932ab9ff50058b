"""Product event reports: hourly deduplication, merging of microbatches, the
daily roll-up, the event-type domain check and the watermarked stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import epoch_millis_to_date, epoch_millis_to_ts
from dimforge.operators.checks import check_enum, fail_if_any
from dimforge.operators.microbatch import daily_from_hourly, microbatch_dedup, microbatch_merge
from dimforge.plans import inputs
from dimforge.session import fresh_folder
from dimforge.sources.readers import scan_json, stream_path
from dimforge.sources.schemas import PRODUCT_EVENTS
from dimforge.streaming.jobs import hourly_counts_stream, run_available
from dimforge.streaming.merging import MergedTable, merge_available

KEYS = ("product_id", "event_type")

# Allowed product event types, compared exactly (case and spaces matter).
EVENT_TYPES = ("view", "cart", "purchase", "refund", "share")

# Batches of the two-batch merge split at this UTC instant.
BATCH_SPLIT = "2023-01-16T00:00:00+00:00"


def _epoch_ms(iso: str) -> int:
    return int(dt.datetime.fromisoformat(iso).timestamp() * 1000)


def product_events_hourly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, event type and UTC hour: first and last time, reports
    and the first time per reporting location."""
    out = microbatch_dedup(inputs.product_events(spark, data_dir), KEYS,
                           "event_timestamp_epoch", "event_location")
    return out.select(*KEYS, "window_start", "first_event_epoch", "last_event_epoch",
                      "num_hits", "locations")


def product_events_batch_merge(spark: SparkSession, data_dir: str,
                               split: str = BATCH_SPLIT) -> DataFrame:
    """Aggregate the reports before and after ``split`` as two batches and
    merge them; equal to aggregating all reports at once."""
    events = inputs.product_events(spark, data_dir)
    cut = F.lit(_epoch_ms(split))
    early = microbatch_dedup(events.where(F.col("event_timestamp_epoch") < cut), KEYS,
                             "event_timestamp_epoch", "event_location", hourly=False)
    late = microbatch_dedup(events.where(F.col("event_timestamp_epoch") >= cut), KEYS,
                            "event_timestamp_epoch", "event_location", hourly=False)
    return microbatch_merge(early, late, KEYS).select(
        *KEYS, "first_event_epoch", "last_event_epoch", "num_hits", "locations")


def product_events_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly aggregates rolled up to one row per product, type and UTC day."""
    hourly = product_events_hourly_dedup(spark, data_dir)
    return daily_from_hourly(hourly, KEYS).select(
        *KEYS, "event_date", "first_event_epoch", "last_event_epoch", "num_hits", "num_hours",
        "locations")


def product_event_type_check(spark: SparkSession, data_dir: str, strict: bool = False
                             ) -> DataFrame:
    """Event types outside the allowed domain, with row counts."""
    found = check_enum(inputs.product_events(spark, data_dir), "event_type", EVENT_TYPES)
    return fail_if_any(found, "product event types") if strict else found


def read_product_events_json(spark: SparkSession, path: str, rejects: str
                             ) -> tuple[DataFrame, DataFrame]:
    """Typed product events from JSON lines read with the declared schema.

    Lines that fail to parse are written to ``rejects`` instead of failing
    the load.  Returns (typed rows, rejected lines as read back from
    ``rejects``; count them to gate the load).
    """
    raw = scan_json(spark, path, PRODUCT_EVENTS, corrupt_column="_corrupt_record")
    # The reject write reads every column: Spark refuses scans of raw JSON
    # that would read the corrupt-record column alone.
    raw.where(F.col("_corrupt_record").isNotNull()).write.mode("overwrite").json(rejects)
    good = raw.where(F.col("_corrupt_record").isNull()).select(
        *PRODUCT_EVENTS.fieldNames(),
        epoch_millis_to_ts("event_timestamp_epoch").alias("event_ts"))
    bad = spark.read.schema(raw.schema).json(rejects)
    return good, bad


def load_product_events_json(spark: SparkSession, source: str, target: str, rejects: str) -> int:
    """Write typed product events from JSON lines to ``target`` and the lines
    that fail to parse to ``rejects``; returns how many those are."""
    good, bad = read_product_events_json(spark, source, rejects)
    good.write.mode("overwrite").parquet(target)
    return bad.count()


def product_events_stream(spark: SparkSession, path: str, max_files: int = 100) -> DataFrame:
    """Product reports read as a file stream (declared schema) from the files
    at ``path``, a folder or a pattern, with the event time as a UTC
    timestamp.  New files are picked up by later triggers."""
    stream = spark.readStream.schema(PRODUCT_EVENTS).option("maxFilesPerTrigger", max_files).parquet(path)
    return stream.withColumn("event_ts", epoch_millis_to_ts("event_timestamp_epoch"))


def product_events_stream_hourly(spark: SparkSession, data_dir: str, output: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Hourly counts per product and type from a watermarked stream; each
    hour is appended to ``output`` once it closes.  Returns the output.

    Hours within the watermark delay of the newest event stay open (not yet
    emitted) until later data arrives.
    """
    root = fresh_folder(spark, "product-hourly") if output is None or checkpoint is None else None
    output = output or f"{root}/output"
    checkpoint = checkpoint or f"{root}/checkpoint"
    counts = hourly_counts_stream(product_events_stream(spark, stream_path(data_dir, "product_events")), KEYS, "event_ts",
                                  "event_timestamp_epoch")
    run_available(counts, output, checkpoint)
    return spark.read.parquet(output).select(*KEYS, "window_start", "num_hits",
                                             "first_event_epoch", "last_event_epoch")


DAILY_DDL = ("product_id bigint, event_type string, event_date date, first_event_epoch bigint, "
             "last_event_epoch bigint, num_hits bigint, locations map<string,bigint>")


def merge_product_events(spark: SparkSession, source: str, path: str | None = None, max_files: int = 100
                         ) -> DataFrame:
    """Keep one row for each product, type and UTC day up to date with the
    reports that arrive as files at ``source``, a folder or a pattern.

    Late reports count in full.  A batch that comes twice, also after a stop
    halfway, counts once (see ``dimforge.streaming.merging``).
    """
    path = path or fresh_folder(spark, "product-days")
    table = MergedTable(f"{path}/table", "event_date", spark.createDataFrame([], DAILY_DDL).schema)
    keys = [*KEYS, "event_date"]

    def by_day(batch: DataFrame) -> DataFrame:
        dated = batch.withColumn("event_date", epoch_millis_to_date(F.col("event_timestamp_epoch")))
        return microbatch_dedup(dated, keys, "event_timestamp_epoch", "event_location", hourly=False)

    merge_available(product_events_stream(spark, source, max_files), table, by_day,
                    lambda stored, arrived: microbatch_merge(stored, arrived, keys), f"{path}/checkpoint")
    return table.read(spark)
