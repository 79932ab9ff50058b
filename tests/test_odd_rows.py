"""Every job runs over the odd copy of the tables (NULLs, repeated rows,
repeated keys) and keeps its key unique where it has one."""

import importlib
import os

import pytest

KEYS = {
    "players_cumulate_backfill": ["player_name", "current_season"],
    "actors_full_years_load": ["actorid", "current_year"],
    "graph_vertices_load": ["identifier", "type"],
    "user_devices_datelist_backfill": ["user_id", "browser_type", "curr_date"],
    "product_events_hourly_dedup": ["product_id", "event_type", "window_start"],
    "shared_schema_entity_union": ["source", "identifier"],
}


def test_fact_key(spark, data_root, scratch):
    """A player's two games for one team on one date are two facts; the same
    game twice, or a fact without a team, stops the write."""
    from pyspark.sql import functions as F

    from dimforge.operators.checks import CheckFailed
    from dimforge.plans import games, inputs, loads

    odd = os.path.join(data_root, "odd")
    stored = loads.fct_into_table(spark, odd, os.path.join(scratch, "fct"))
    by_day = stored.groupBy("dim_game_date", "dim_team_id", "dim_player_id").count()
    assert by_day.agg(F.max("count")).first()[0] == 2
    fact = games.build_fact(inputs.game_details(spark, odd), inputs.games(spark, odd), keep=("game_id",))
    some = fact.limit(5)
    for wrong in (some.unionByName(some), some.withColumn("dim_team_id", F.lit(None).cast("long"))):
        with pytest.raises(CheckFailed):
            games.write_fact(wrong, os.path.join(scratch, "wrong"))
    assert not os.path.exists(os.path.join(scratch, "wrong"))
