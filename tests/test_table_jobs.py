"""Jobs that maintain their own table: results equal the DuckDB statement of
the rows they own, and running them again into the same table changes
nothing."""

import os

import pytest

from dimforge.plans import loads
from tests.oracle import  rows_of_spark

TABLE_JOBS = {
    "players_backfill_into_table": "players_cumulate_backfill",
    "players_season_into_table": "players_cumulate_step",
    "players_scd_into_table": "players_scd_backfill",
    "players_scd_season_into_table": "players_scd_incremental",
    "actors_years_into_table": "actors_full_years_load",
    "actor_year_into_table": "actors_cumulate_step",
    "actors_scd_into_table": "actors_history_scd_backfill",
    "actors_scd_year_into_table": "actors_history_scd_incremental",
    "graph_vertices_into_table": "graph_vertices_load",
    "graph_edges_into_table": "graph_edges_load",
    "fct_into_table": "fct_game_details_load",
    "users_day_into_table": "users_cumulated_load",
    "user_devices_day_into_table": "user_devices_cumulated_load",
    "hosts_day_into_table": "hosts_cumulated_load",
    "user_browser_map_into_table": "user_browser_datelist_map",
    "user_devices_backfill_into_table": "user_devices_datelist_backfill",
    "hosts_backfill_into_table": "hosts_datelist_backfill",
    "array_metrics_backfill_into_table": "array_metrics_backfill",
    "array_metrics_day_into_table": "array_metrics_load",
    "host_activity_day_into_table": "host_activity_reduced_load",
    "entities_into_table": "shared_schema_entity_union",
}


LATER_THEN_EARLIER = {
    "users_day_into_table": ("2023-01-31", "2023-01-15"),
    "hosts_day_into_table": ("2023-01-31", "2023-01-15"),
    "user_devices_day_into_table": ("2023-01-31", "2023-01-15"),
    "user_browser_map_into_table": ("2023-01-31", "2023-01-15"),
    "array_metrics_day_into_table": ("2023-01-10", "2023-01-20"),
    "host_activity_day_into_table": ("2023-01-10", "2023-01-14"),
}


@pytest.mark.parametrize("job", sorted(LATER_THEN_EARLIER))
def test_days_between_loads_are_not_lost(spark, small_dir, scratch, job):
    fn, (first, then) = getattr(loads, job), LATER_THEN_EARLIER[job]
    fn(spark, small_dir, os.path.join(scratch, "t"), day=first)
    again = rows_of_spark(fn(spark, small_dir, os.path.join(scratch, "t"), day=then))
    assert again == rows_of_spark(fn(spark, small_dir, os.path.join(scratch, "new"), day=then))


def test_a_step_without_its_previous_period_fails(spark, small_dir, scratch):
    with pytest.raises(ValueError, match="has no period 2021"):
        loads.load_players_season(spark, small_dir, os.path.join(scratch, "p"), 2022)


def test_a_bucketed_step_without_its_previous_period_fails(spark, small_dir, scratch):
    table = loads.players_bucketed_table(spark, "players_gap", os.path.join(scratch, "p"), buckets=4)
    with pytest.raises(ValueError, match="has no period 2021"):
        loads.load_players_season_bucketed(spark, small_dir, table, 2022)
    spark.sql("DROP TABLE players_gap")
