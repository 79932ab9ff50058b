"""Streams: deduplication across batches, restart from a checkpoint, and
hourly windows that close with the watermark."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from dimforge.plans import lake, product
from dimforge.streaming import dedup_stream, hourly_counts_stream, run_available


def _write(spark, rows, folder):
    # Made-up hits; the event times are the only thing that matters here.
    df = spark.createDataFrame(rows, "url string, referrer string, user_id decimal(38,0), "
                                     "device_id string, host string, event_time string")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_dedup_across_batches_and_restart(spark, scratch):
    source = os.path.join(scratch, "in")
    hit = ("/a", None, Decimal(1), "d", "h", "2023-01-05 10:00:00")
    _write(spark, [hit, hit, ("/b", None, Decimal(2), "d", "h", "2023-01-05 10:10:00")], source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = dedup_stream(lake.web_events_stream(spark, source),
                          ["url", "referrer", "user_id", "device_id", "host", "event_ts"],
                          "event_ts")
    run_available(stream, out, ckpt)
    assert spark.read.parquet(out).count() == 2
    # A second file arrives with a copy of an earlier hit and a new one; the
    # restarted query continues from the checkpoint.
    _write(spark, [hit, ("/c", None, Decimal(3), "d", "h", "2023-01-05 10:20:00")], source)
    stream = dedup_stream(lake.web_events_stream(spark, source),
                          ["url", "referrer", "user_id", "device_id", "host", "event_ts"],
                          "event_ts")
    run_available(stream, out, ckpt)
    urls = sorted(r.url for r in spark.read.parquet(out).collect())
    assert urls == ["/a", "/b", "/c"]


def test_hourly_windows_close_with_watermark(spark, scratch):
    source = os.path.join(scratch, "pe")
    base = 1672531200000  # 2023-01-01 00:00 UTC
    # Made-up product reports across three hours.
    rows = [(1, "view", base + 60_000, "a"), (1, "view", base + 120_000, "b"),
            (1, "view", base + 3_600_000 + 5, "a"), (2, "cart", base + 3 * 3_600_000, None)]
    df = spark.createDataFrame(rows, "product_id long, event_type string, "
                                     "event_timestamp_epoch long, event_location string")
    df.coalesce(1).write.parquet(source)
    counts = hourly_counts_stream(product.product_events_stream(spark, source),
                                  product.KEYS,
                                  "event_ts", "event_timestamp_epoch")
    out = os.path.join(scratch, "out")
    run_available(counts, out, os.path.join(scratch, "ckpt"))
    got = sorted((r.product_id, r.num_hits, r.first_event_epoch)
                 for r in spark.read.parquet(out).collect())
    # The last hour is still open: the watermark is one hour behind it.
    assert got == [(1, 1, base + 3_600_000 + 5), (1, 2, base + 60_000)]


def test_hit_stream_on_the_table_equals_distinct_hits(spark, small_dir):
    """The whole table arrives in one micro-batch, so nothing is late and
    every distinct hit appears exactly once."""
    got = lake.web_events_stream_dedup(spark, small_dir)
    typed = lake.split_readable(lake.read_web_events(
        spark, os.path.join(small_dir, "web_events.parquet")))[0]
    want = typed.select("url", "referrer", "user_id", "device_id", "host", "event_ts").distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_stream_matches_batch_for_closed_hours(spark, small_dir):
    streamed = product.product_events_stream_hourly(spark, small_dir)
    batch = product.product_events_hourly_dedup(spark, small_dir).select(
        *product.KEYS, "window_start", "num_hits", "first_event_epoch", "last_event_epoch")
    newest = product.inputs.product_events(spark, small_dir).agg(
        F.max("event_timestamp_epoch")).collect()[0][0]
    watermark_ms = newest - 3_600_000
    assert streamed.exceptAll(batch).count() == 0
    missing = batch.exceptAll(streamed).collect()
    # Only hours the watermark has not passed yet may be missing.
    assert all(r.window_start.timestamp() * 1000 + 3_600_000 > watermark_ms for r in missing)


def test_hourly_stream_restart_emits_each_hour_once(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, n) for n in ("pe", "out", "ckpt"))
    base = 1672531200000  # 2023-01-01 00:00 UTC
    schema = "product_id long, event_type string, event_timestamp_epoch long, event_location string"
    # Made-up reports: the first file leaves hour 0 open, the second closes it.
    spark.createDataFrame([(1, "view", base + 10, "a"), (1, "view", base + 20, "b")], schema) \
        .coalesce(1).write.mode("append").parquet(source)

    def run():
        counts = hourly_counts_stream(product.product_events_stream(spark, source),
                                      product.KEYS, "event_ts", "event_timestamp_epoch")
        run_available(counts, out, ckpt)

    run()
    assert spark.read.parquet(out).count() == 0
    spark.createDataFrame([(1, "view", base + 3 * 3_600_000, "a")], schema) \
        .coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    rows = [(r.num_hits, r.first_event_epoch) for r in spark.read.parquet(out).collect()]
    assert rows == [(2, base + 10)]


def test_streams_read_a_table_of_part_files(spark, small_dir, scratch):
    from dimforge.sources.readers import read_table

    for name, job in (("web_events", lake.web_events_stream_dedup), ("product_events", product.product_events_stream_hourly)):
        table = read_table(spark, small_dir, name)
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        table.limit(5).write.parquet(f"{scratch}/{name}_old.parquet")
        assert job(spark, scratch).exceptAll(job(spark, small_dir)).count() == 0
        assert job(spark, scratch).count() == job(spark, small_dir).count()
