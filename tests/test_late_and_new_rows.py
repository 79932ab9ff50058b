"""Stored state brought up to date by late, new and repeated rows equals one made from all rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimforge.operators.microbatch import microbatch_merge
from dimforge.operators.scd import Scd2Names, scd2_late_period
from dimforge.plans import games, inputs, loads, players, product, reference_sql, web_reduced
from dimforge.streaming.merging import MergedTable
from tests.oracle import assert_same, duckdb_over, rows_of_spark


@pytest.mark.parametrize("late", [1996, 2003, 2022])
def test_any_late_season(spark, mid_dir, late):
    rows = inputs.player_seasons(spark, mid_dir)
    before = players.seasons_history(rows.where(F.col("season") != late))
    after = players.players_scd_late_season(before, rows, late)
    assert rows_of_spark(after) == rows_of_spark(players.seasons_history(rows))


def test_late_period_splits_joins_and_starts_intervals(spark):
    """Made-up histories over periods 1 to 6; each key shows one case."""
    names = Scd2Names("start", "end", "as_of")
    ddl = "key string, class string, active boolean, start int, end int, as_of int"
    history = spark.createDataFrame([
        ("split", "a", True, 1, 2, 6), ("split", "a", False, 3, 6, 6),
        ("joined", "a", True, 1, 2, 6), ("joined", "a", False, 3, 3, 6), ("joined", "a", True, 4, 6, 6),
        ("earlier", "b", True, 5, 6, 6), ("other", "a", False, 2, 6, 6)], ddl)
    late = spark.createDataFrame([("split", "b"), ("joined", "a"), ("earlier", "a"), ("new", "c")], "key string, class string")
    done = scd2_late_period(history, late, ["key"], ["class"], "active", 3, 6, names)
    want = {("split", "a", True, 1, 2, 6), ("split", "b", True, 3, 3, 6), ("split", "b", False, 4, 6, 6),
            ("joined", "a", True, 1, 6, 6), ("earlier", "a", True, 3, 3, 6), ("earlier", "a", False, 4, 4, 6),
            ("earlier", "b", True, 5, 6, 6), ("new", "c", True, 3, 3, 6), ("new", "c", False, 4, 6, 6),
            ("other", "a", False, 2, 6, 6)}
    assert {tuple(r) for r in done.collect()} == want
    again = scd2_late_period(done, late, ["key"], ["class"], "active", 3, 6, names)
    assert {tuple(r) for r in again.collect()} == want and again.count() == len(want)
    with pytest.raises(ValueError):
        scd2_late_period(history, late, ["key"], ["class"], "active", 7, 6, names)


@pytest.mark.parametrize("season", [2010, 2022])
def test_pair_edges_update(spark, small_dir, scratch, season):
    root = os.path.join(scratch, "edges")
    statement = reference_sql.statement("player_pair_edges_update")
    assert_same(loads.player_pair_edges_update(spark, small_dir, root, season), duckdb_over(small_dir), statement)
    stored = spark.read.parquet(f"{root}/edges-{season}").select(*games.EDGE_COLUMNS)
    assert_same(stored, duckdb_over(small_dir), reference_sql.statement("graph_edges_load"))
    again = games.updated_edges(stored, inputs.game_details(spark, small_dir))
    assert rows_of_spark(again) == rows_of_spark(stored)


def test_type2_browser(spark, mid_dir):
    assert_same(web_reduced.monthly_hits_by_type2_browser(spark, mid_dir), duckdb_over(mid_dir),
                reference_sql.statement("monthly_hits_by_type2_browser"))


def daily(df):
    return Counter((r.product_id, r.event_type, r.event_date, r.first_event_epoch, r.last_event_epoch, r.num_hits,
                    tuple(sorted(r.locations.items()))) for r in df.collect())


def test_merging_stream(spark, small_dir, scratch):
    """Files that arrive later continue the stored rows; all at once gives the same."""
    events = inputs.product_events(spark, small_dir)
    folder, path = f"{scratch}/in", f"{scratch}/out"
    first, second = events.randomSplit([0.6, 0.4], 3)
    first.repartition(3).write.parquet(folder)
    product.merge_product_events(spark, folder, path, max_files=1)
    second.repartition(2).write.mode("append").parquet(folder)
    done = daily(product.merge_product_events(spark, folder, path, max_files=1))
    assert sum(r[5] * n for r, n in done.items()) == events.count()
    events.coalesce(1).write.parquet(f"{scratch}/all")
    assert daily(product.merge_product_events(spark, f"{scratch}/all")) == done


def test_repeated_and_stopped_batches(spark, scratch, monkeypatch):
    """Batches made up for this test: one comes twice, one is stopped before it is entered."""
    schema = spark.createDataFrame([], product.DAILY_DDL).schema
    table = MergedTable(scratch, "event_date", schema)
    keys = ["product_id", "event_type", "event_date"]

    def batch(*days):
        rows = spark.createDataFrame([(1, "view", d, 5, 5, 1, {"x": 5}) for d in days],
                                     product.DAILY_DDL.replace("event_date date", "event_date string"))
        return rows.withColumn("event_date", F.col("event_date").cast("date"))

    def merge(stored, arrived):
        return microbatch_merge(stored, arrived, keys)

    def hits():
        return {str(r.event_date): r.num_hits for r in table.read(spark).collect()}

    assert table.merge_batch(batch("2023-01-01", "2023-01-02"), 0, merge)
    assert not table.merge_batch(batch("2023-01-01", "2023-01-02"), 0, merge)
    assert table.merge_batch(batch(), 1, merge) and not table.merge_batch(batch(), 1, merge)
    with monkeypatch.context() as patch:
        patch.setattr(type(table._ledger), "write_periods", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge_batch(batch("2023-01-02", "2023-01-03"), 2, merge)
    assert hits() == {"2023-01-01": 1, "2023-01-02": 1}
    assert table.merge_batch(batch("2023-01-02", "2023-01-03"), 2, merge)
    assert hits() == {"2023-01-01": 1, "2023-01-02": 2, "2023-01-03": 1}
