"""Streaming operators and a runner.

State is bounded by the watermark: deduplication keeps a key only while
its event time is within ``delay`` of the largest time seen, and hourly
windows are emitted (once) when the watermark passes their end.  Progress
and state live in a checkpoint folder, so a stopped query restarts where it
left off without losing or repeating output in a file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def dedup_stream(stream: DataFrame, keys: Sequence[str], ts_col: str,
                 delay: str = "1 hour") -> DataFrame:
    """Drop repeats of ``keys`` whose event times lie within ``delay``.

    Rows arriving behind the watermark (largest time seen minus ``delay``)
    may be dropped; copies further apart than ``delay`` may both pass.
    """
    return stream.withWatermark(ts_col, delay).dropDuplicatesWithinWatermark(list(keys))


def hourly_counts_stream(stream: DataFrame, keys: Sequence[str], ts_col: str, epoch_col: str,
                         delay: str = "1 hour") -> DataFrame:
    """Per key and tumbling UTC hour: rows and first and last epoch, emitted
    once the watermark passes the hour's end (append mode)."""
    agg = (stream.withWatermark(ts_col, delay)
           .groupBy(F.window(ts_col, "1 hour").alias("__w"), *keys)
           .agg(F.count("*").alias("num_hits"), F.min(epoch_col).alias("first_event_epoch"),
                F.max(epoch_col).alias("last_event_epoch")))
    return agg.select(*keys, F.col("__w.start").alias("window_start"), "num_hits",
                      "first_event_epoch", "last_event_epoch")


def run_available(stream: DataFrame, output: str, checkpoint: str,
                  fmt: str = "parquet", mode: str = "append") -> StreamingQuery:
    """Process everything available now into ``output`` and stop.

    Rerunning with the same ``checkpoint`` continues after the last committed
    batch; the file sink's own log makes readers see each batch once.
    """
    query = (stream.writeStream.format(fmt).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(output))
    query.awaitTermination()
    return query
