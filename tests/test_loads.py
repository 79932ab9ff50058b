"""Table-writing loads: step loads read their own previous partition, reruns
change nothing, and stopped backfills resume to the same rows."""

import os

from pyspark.sql import functions as F

from dimforge.plans import actors, loads, players, web_activity, web_reduced


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_players_season_loads_equal_backfill(spark, small_dir, scratch):
    path = os.path.join(scratch, "players")
    for season in range(1996, 2000):
        loads.load_players_season(spark, small_dir, path, season)
    loads.load_players_season(spark, small_dir, path, 1998)  # rerun a season
    table = loads.players_table(spark, path).read(spark)
    back = players.players_cumulate_backfill(spark, small_dir, 1996, 1999)
    assert _rows(table) == _rows(back.select(*table.columns))


def test_actor_years_resume_after_stop(spark, small_dir, scratch):
    path = os.path.join(scratch, "actors")
    first = loads.load_actors_years(spark, small_dir, path, 1970, 1973)
    resumed = loads.load_actors_years(spark, small_dir, path, 1970, 1976, chunk=2)
    assert resumed and min(resumed) == max(first) + 1
    table = loads.actors_table(spark, path).read(spark)
    back = actors.actors_full_years_load(spark, small_dir, 1970, 1976)
    assert _rows(table) == _rows(back.select(*table.columns))


def test_actor_year_step_load_matches(spark, small_dir, scratch):
    path = os.path.join(scratch, "actors_steps")
    for year in range(1970, 1974):
        loads.load_actor_year(spark, small_dir, path, year)
    table = loads.actors_table(spark, path).read(spark)
    back = actors.actors_full_years_load(spark, small_dir, 1970, 1973)
    assert _rows(table) == _rows(back.select(*table.columns))


def test_hosts_backfill_resumes(spark, small_dir, scratch):
    path = os.path.join(scratch, "hosts")
    loads.load_hosts_backfill(spark, small_dir, path, "2023-01-04")
    loads.load_hosts_backfill(spark, small_dir, path, "2023-01-09", chunk=3)
    table = spark.read.parquet(path).select("host", "curr_date", "host_activity_datelist")
    back = web_activity.hosts_datelist_backfill(spark, small_dir, "2023-01-09")
    assert _rows(table) == _rows(back)


def test_user_day_loads_and_array_upserts(spark, small_dir, scratch):
    users, arrays = os.path.join(scratch, "users"), os.path.join(scratch, "arrays")
    for day in ["2023-01-01", "2023-01-02", "2023-01-03"]:
        loads.load_users_day(spark, small_dir, users, day)
        loads.upsert_array_metrics(spark, small_dir, arrays, day)
    loads.upsert_array_metrics(spark, small_dir, arrays, "2023-01-02")  # rerun a day
    got_users = spark.read.parquet(users).where(F.col("date") == "2023-01-03") \
        .select("user_id", "date", "dates_active")
    want_users = web_activity.users_datelist_backfill(spark, small_dir, "2023-01-03",
                                                      latest_only=True)
    assert _rows(got_users) == _rows(want_users)
    got_arrays = spark.read.parquet(arrays).select("user_id", "month_start", "metric_name",
                                                   "metric_array")
    want_arrays = web_reduced.array_metrics_backfill(spark, small_dir, "2023-01-03").where(
        F.col("month_start") == F.lit("2023-01-01").cast("date"))
    assert _rows(got_arrays) == _rows(want_arrays)


def test_scd_tables_advance_from_partitions(spark, mid_dir, scratch):
    players_path, scd_path = os.path.join(scratch, "players"), os.path.join(scratch, "scd")
    loads.load_players_backfill(spark, mid_dir, players_path)
    loads.load_players_scd(spark, mid_dir, scd_path, 2021)
    loads.load_players_scd_season(spark, scd_path, players_path, 2022)
    got = spark.read.parquet(scd_path).where(F.col("current_season") == 2022)
    want = players.players_scd_backfill(spark, mid_dir, 2022)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_actor_scd_tables_advance_from_partitions(spark, small_dir, scratch):
    actors_path, scd_path = os.path.join(scratch, "actors"), os.path.join(scratch, "ascd")
    loads.load_actors_years(spark, small_dir, actors_path, chunk=60)
    loads.load_actors_scd(spark, small_dir, scd_path, 2020)
    loads.load_actors_scd_year(spark, scd_path, actors_path, 2021)
    got = spark.read.parquet(scd_path).where(F.col("current_year") == 2021)
    want = actors.actors_history_scd_incremental(spark, small_dir, 2021)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_graph_load_writes_checked_tables(spark, small_dir, scratch):
    v, e = os.path.join(scratch, "v"), os.path.join(scratch, "e")
    loads.load_graph(spark, small_dir, v, e)
    assert spark.read.parquet(v).select("type").distinct().count() == 3
    assert spark.read.parquet(e).count() > 0


def test_bucketed_daily_loads_fold_to_backfill(spark, small_dir, scratch):
    hosts = loads.hosts_bucketed_table(spark, "hosts_bucketed_t", os.path.join(scratch, "h"),
                                       buckets=8)
    users = loads.user_devices_bucketed_table(spark, "user_devices_bucketed_t",
                                              os.path.join(scratch, "u"), buckets=8)
    for day in ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04", "2023-01-04"]:
        loads.load_hosts_day_bucketed(spark, small_dir, hosts, day)
        loads.load_user_devices_day_bucketed(spark, small_dir, users, day)
    got = spark.table("hosts_bucketed_t").select("host", "curr_date", "host_activity_datelist")
    want = web_activity.hosts_datelist_backfill(spark, small_dir, "2023-01-04")
    assert _rows(got) == _rows(want)
    got = spark.table("user_devices_bucketed_t").where(F.col("curr_date") == "2023-01-04") \
        .select("user_id", "browser_type", "curr_date", "device_activity_datelist")
    want = web_activity.user_devices_cumulated_load(spark, small_dir, "2023-01-04")
    assert _rows(got) == _rows(want)


def test_bucketed_cumulative_loads_fold_to_backfill(spark, small_dir, scratch):
    ptable = loads.players_bucketed_table(spark, "players_bucketed_t",
                                          os.path.join(scratch, "p"), buckets=8)
    atable = loads.actors_bucketed_table(spark, "actors_bucketed_t",
                                         os.path.join(scratch, "a"), buckets=8)
    for season in range(1996, 2000):
        loads.load_players_season_bucketed(spark, small_dir, ptable, season)
    for year in range(1970, 1975):
        loads.load_actor_year_bucketed(spark, small_dir, atable, year)
    got = spark.table("players_bucketed_t")
    want = players.players_cumulate_backfill(spark, small_dir, 1996, 1999)
    assert _rows(got.select(*want.columns)) == _rows(want)
    got = spark.table("actors_bucketed_t")
    want = actors.actors_full_years_load(spark, small_dir, 1970, 1974)
    assert _rows(got.select(*want.columns)) == _rows(want)
