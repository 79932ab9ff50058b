"""Table-writing loads: the daily and yearly steps read the previous period
from their own table and write one period; backfills write every period and
resume after the last complete one; reduced facts are upserted month by
month.  Every load is idempotent: rerunning a period rewrites that period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.operators.checks import check_primary_key, fail_if_any
from dimforge.operators.graph import pair_totals
from dimforge.operators.scd import scd2_incremental
from dimforge.plans import actors, games, inputs, players, web_activity, web_reduced
from dimforge.session import checkpoint_root
from dimforge.sources.tables import PeriodTable


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def players_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(path, "current_season", players.empty_players(spark).schema)


def actors_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(path, "current_year", actors.empty_actors(spark).schema)


def load_players_backfill(spark: SparkSession, data_dir: str, path: str,
                          start: int = players.FIRST_SEASON, end: int = players.LAST_SEASON) -> None:
    """Rebuild the players table, partitioned by current_season; a rerun
    replaces the table with the same rows."""
    players_table(spark, path).replace_all(
        players.players_cumulate_backfill(spark, data_dir, start, end))


def load_players_season(spark: SparkSession, data_dir: str, path: str, season: int) -> None:
    """Read the previous season's partition, fold in ``season`` and write its
    partition (nothing else changes).  Fails if the previous season is missing."""
    table = players_table(spark, path)
    prev = table.read_previous(spark, season - 1, season <= players.FIRST_SEASON)
    table.write_periods(players.players_cumulate_step(spark, data_dir, season, prev=prev))
    table.mark_complete(spark, season)


def load_actor_year(spark: SparkSession, data_dir: str, path: str, year: int) -> None:
    """Read the previous year's partition, fold in ``year`` and write its
    partition; rerunning a year replaces only that year.  Fails if the previous
    year is missing."""
    table = actors_table(spark, path)
    prev = table.read_previous(spark, year - 1, year <= actors.FIRST_YEAR)
    table.write_periods(actors.actors_cumulate_step(spark, data_dir, year, prev=prev))
    table.mark_complete(spark, year)


def load_resumable(table: PeriodTable, spark: SparkSession, periods: list,
                   build: Callable[[object, object], DataFrame], chunk: int = 1) -> list:
    """Write ``periods`` in order, ``chunk`` periods per commit, skipping the
    ones already complete.  ``build(after, upto)`` returns the rows of the
    periods after ``after`` up to ``upto`` (computed in one pass, not from the
    stored partitions).  Returns the periods written by this run."""
    done = table.last_complete(spark)
    todo = [p for p in periods if done is None or p > done]
    written = []
    for i in range(0, len(todo), chunk):
        part = todo[i:i + chunk]
        after = done if i == 0 else todo[i - 1]
        table.write_periods(build(after, part[-1]))
        table.mark_complete(spark, part[-1])
        written += part
    return written


def load_actors_years(spark: SparkSession, data_dir: str, path: str,
                      start: int = actors.FIRST_YEAR, end: int = actors.LAST_YEAR,
                      chunk: int = 1) -> list:
    """Fill the actors table year by year, resuming after the last complete
    year.  The films are read once, into a checkpoint that every commit uses."""
    checkpoint_root(spark)
    periods = actors.actors_periods_frame(spark, data_dir).checkpoint()

    def build(after, upto):
        out = actors.cumulate_backfill(periods, actors.ACTORS, start, upto,
                                       resume_after=after)
        return out.select(*actors.SNAPSHOT_COLUMNS)

    return load_resumable(actors_table(spark, path), spark, list(range(start, end + 1)), build,
                          chunk)


def _days(start: str, end: str) -> list[dt.date]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def load_user_devices_backfill(spark: SparkSession, data_dir: str, path: str,
                               end: str = web_activity.LOAD_END, chunk: int = 1) -> list:
    """Fill the per-user, per-browser date-list table one curr_date partition
    at a time, resuming after the last complete day.  The log is read once,
    into a checkpoint of distinct active days that every commit uses."""
    checkpoint_root(spark)
    days = web_activity.user_browser_activity(spark, data_dir).distinct().checkpoint()
    sample = web_activity.user_devices_datelist_backfill(spark, data_dir, end, activity=days)
    table = PeriodTable(path, "curr_date", sample.schema)

    def build(after, upto):
        return web_activity.user_devices_datelist_backfill(
            spark, data_dir, upto.isoformat(), activity=days,
            resume_after=after.isoformat() if after is not None else None)

    return load_resumable(table, spark, _days(web_activity.LOAD_START, end), build, chunk)


def load_hosts_backfill(spark: SparkSession, data_dir: str, path: str,
                        end: str = web_activity.LOAD_END, chunk: int = 1) -> list:
    """Fill the per-host date-list table one curr_date partition at a time,
    resuming after the last complete day, with one read of the log."""
    checkpoint_root(spark)
    days = web_activity.host_activity(spark, data_dir).checkpoint()
    sample = web_activity.hosts_datelist_backfill(spark, data_dir, end, activity=days)
    table = PeriodTable(path, "curr_date", sample.schema)

    def build(after, upto):
        return web_activity.hosts_datelist_backfill(
            spark, data_dir, upto.isoformat(), activity=days,
            resume_after=after.isoformat() if after is not None else None)

    return load_resumable(table, spark, _days(web_activity.LOAD_START, end), build, chunk)


def load_users_day(spark: SparkSession, data_dir: str, path: str, day: str) -> None:
    """Read the previous day's user date lists, fold in ``day`` and write the
    ``day`` partition.  Fails if the previous day is missing."""
    schema = _schema(spark, "user_id string, date date, dates_active array<date>")
    table = PeriodTable(path, "date", schema)
    prev_day = (dt.date.fromisoformat(day) - dt.timedelta(days=1))
    prev = table.read_previous(spark, prev_day, day <= web_activity.LOAD_START)
    table.write_periods(web_activity.users_cumulated_load(spark, data_dir, day, prev=prev))
    table.mark_complete(spark, dt.date.fromisoformat(day))


def upsert_array_metrics(spark: SparkSession, data_dir: str, path: str, day: str) -> None:
    """Load one day into the array_metrics table (partitioned by month).

    Only the month of ``day`` is read and rewritten; within it, site-hit
    arrays are replaced by offset and rows of other metrics are kept.
    """
    schema = _schema(spark, "user_id decimal(38,0), month_start date, metric_name string, "
                            "metric_array array<float>")
    table = PeriodTable(path, "month_start", schema)
    month = dt.date.fromisoformat(day).replace(day=1)
    prev = table.read_period(spark, month)
    loaded = web_reduced.array_metrics_load(spark, data_dir, day, prev=prev)
    table.write_periods(loaded.where(F.col("month_start") == F.lit(month)))


# --- type-2 history tables ---------------------------------------------------------

PLAYERS_SCD_DDL = ("player_name string, scoring_class string, is_active boolean, "
                   "start_season int, end_season int, current_season int")
ACTORS_SCD_DDL = ("actorid string, actor string, quality_class string, is_active boolean, "
                  "start_date int, end_date int, current_year int")


def load_players_scd(spark: SparkSession, data_dir: str, path: str, as_of: int = 2021) -> None:
    """Write the players type-2 history as of ``as_of`` as that partition."""
    table = PeriodTable(path, "current_season", _schema(spark, PLAYERS_SCD_DDL))
    table.write_periods(players.players_scd_backfill(spark, data_dir, as_of))
    table.mark_complete(spark, as_of)


def load_players_scd_season(spark: SparkSession, scd_path: str, players_path: str,
                            season: int) -> None:
    """Advance the history one season reading only the previous season's
    partition of the history and this season's partition of the players
    table; write this season's partition."""
    table = PeriodTable(scd_path, "current_season", _schema(spark, PLAYERS_SCD_DDL))
    prev = table.read_previous(spark, season - 1, season <= players.FIRST_SEASON)
    snap = players_table(spark, players_path).read_period(spark, season) \
        .select("player_name", "scoring_class", "is_active")
    out = scd2_incremental(prev, snap, ["player_name"], players.TRACKED, season,
                           names=players.SCD_NAMES)
    table.write_periods(out)
    table.mark_complete(spark, season)


def load_actors_scd(spark: SparkSession, data_dir: str, path: str, as_of: int = 2020) -> None:
    """Write the actors type-2 history as of ``as_of`` as that partition."""
    table = PeriodTable(path, "current_year", _schema(spark, ACTORS_SCD_DDL))
    table.write_periods(actors.actors_history_scd_backfill(spark, data_dir, as_of))
    table.mark_complete(spark, as_of)


def load_actors_scd_year(spark: SparkSession, scd_path: str, actors_path: str, year: int) -> None:
    """Advance the actors history one year from the previous year's partition
    and this year's snapshot partition alone."""
    table = PeriodTable(scd_path, "current_year", _schema(spark, ACTORS_SCD_DDL))
    prev = table.read_previous(spark, year - 1, year <= actors.FIRST_YEAR)
    snap = actors_table(spark, actors_path).read_period(spark, year) \
        .select("actorid", "actor", "quality_class", "is_active")
    out = scd2_incremental(prev, snap, ["actorid"], actors.TRACKED, year, carry=["actor"],
                           names=actors.SCD_NAMES)
    table.write_periods(out)
    table.mark_complete(spark, year)


# --- graph --------------------------------------------------------------------------

EDGES_DDL = ("subject_identifier string, subject_type string, object_identifier string, object_type string, "
             "edge_type string, properties string")
EDGE_KEY = ("subject_identifier", "subject_type", "object_identifier", "object_type",
            "edge_type")


def load_vertices(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the vertex table after checking its key.

    The table is checkpointed to the shared checkpoint folder first, so the
    key check and the write read the same computed rows instead of running
    the plan twice.  Types outside the domain fail the job while it runs.
    """
    checkpoint_root(spark)
    vertices = games.graph_vertices_load(spark, data_dir).checkpoint()
    fail_if_any(check_primary_key(vertices.select("identifier", "type"), ["identifier", "type"]),
                "vertex key")
    vertices.write.mode("overwrite").partitionBy("type").parquet(path)


def load_edges(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the edge table after checking its key, in the same way."""
    checkpoint_root(spark)
    edges = games.graph_edges_load(spark, data_dir).checkpoint()
    fail_if_any(check_primary_key(edges.select(*EDGE_KEY), EDGE_KEY), "edge key")
    edges.write.mode("overwrite").partitionBy("edge_type").parquet(path)


def load_graph(spark: SparkSession, data_dir: str, vertices_path: str, edges_path: str) -> None:
    """Write the vertex and edge tables after checking their keys."""
    load_vertices(spark, data_dir, vertices_path)
    load_edges(spark, data_dir, edges_path)


# --- jobs that maintain their table and return what they wrote ----------------------
#
# Each takes the data folder and, optionally, the table folder (a fresh folder
# under the checkpoint root otherwise), performs the load, and returns a read
# of the rows it is responsible for.

def _folder(spark: SparkSession, path: str | None, label: str) -> str:
    from dimforge.session import fresh_folder

    return path or fresh_folder(spark, label)


def players_backfill_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                end: int = players.LAST_SEASON) -> DataFrame:
    """Rebuild the players table (partitioned by season) and return it."""
    path = _folder(spark, path, "players")
    load_players_backfill(spark, data_dir, path, players.FIRST_SEASON, end)
    return players_table(spark, path).read(spark)


def players_season_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                              season: int = players.LAST_SEASON) -> DataFrame:
    """Advance the players table by one season and return that season.

    A table without the previous season is first filled up to it by the
    backfill; the season itself is then folded from the stored partition.
    """
    path = _folder(spark, path, "players")
    table = players_table(spark, path)
    if season > players.FIRST_SEASON and not table.has_period(spark, season - 1):
        table.write_periods(players.players_cumulate_backfill(
            spark, data_dir, players.FIRST_SEASON, season - 1))
    load_players_season(spark, data_dir, path, season)
    return table.read_period(spark, season)


def actors_years_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                            end: int = actors.LAST_YEAR, chunk: int = 13) -> DataFrame:
    """Fill the actors table year by year (``chunk`` years per commit),
    resuming after the last complete year, and return it."""
    path = _folder(spark, path, "actors")
    load_actors_years(spark, data_dir, path, actors.FIRST_YEAR, end, chunk)
    return actors_table(spark, path).read(spark)


def actor_year_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                          year: int = actors.LAST_YEAR) -> DataFrame:
    """Advance the actors table by one year from the stored previous year,
    which is built from the films if the table lacks it."""
    path = _folder(spark, path, "actors")
    table = actors_table(spark, path)
    if year > actors.FIRST_YEAR and (table.last_complete(spark) or 0) < year - 1:
        load_actors_years(spark, data_dir, path, actors.FIRST_YEAR, year - 1, chunk=100)
    if year > actors.FIRST_YEAR and not table.has_period(spark, year - 1):
        periods = actors.actors_periods_frame(spark, data_dir)
        before = actors.cumulate_backfill(periods, actors.ACTORS, actors.FIRST_YEAR, year - 1,
                                          resume_after=year - 2 if year - 2 >= actors.FIRST_YEAR else None)
        table.write_periods(before.select(*actors.SNAPSHOT_COLUMNS))
    load_actor_year(spark, data_dir, path, year)
    return table.read_period(spark, year)


def players_scd_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                           as_of: int = 2021) -> DataFrame:
    """Write the players type-2 history as of ``as_of`` as its partition."""
    path = _folder(spark, path, "players-scd")
    load_players_scd(spark, data_dir, path, as_of)
    return PeriodTable(path, "current_season", _schema(spark, PLAYERS_SCD_DDL)) \
        .read_period(spark, as_of)


def players_scd_season_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                  season: int = players.LAST_SEASON) -> DataFrame:
    """Advance the players history from the stored previous season's
    partition and the stored season snapshot; return the new partition."""
    root = _folder(spark, path, "players-scd-step")
    players_path, scd_path = f"{root}/players", f"{root}/players_scd"
    players_season_into_table(spark, data_dir, players_path, season)
    if not PeriodTable(scd_path, "current_season", _schema(spark, PLAYERS_SCD_DDL)) \
            .has_period(spark, season - 1):
        load_players_scd(spark, data_dir, scd_path, season - 1)
    load_players_scd_season(spark, scd_path, players_path, season)
    return PeriodTable(scd_path, "current_season", _schema(spark, PLAYERS_SCD_DDL)) \
        .read_period(spark, season)


def players_late_season_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                   late: int = 2010, season: int = players.LAST_SEASON) -> DataFrame:
    """Correct the stored players history, as of ``season``, with the rows of the
    ``late`` season, and return it.  A table without that history first gets the
    one that the other seasons give."""
    path = _folder(spark, path, "players-scd-late")
    table = PeriodTable(path, "current_season", _schema(spark, PLAYERS_SCD_DDL))
    rows = inputs.player_seasons(spark, data_dir)
    if not table.has_period(spark, season):
        table.write_periods(players.seasons_history(rows.where(F.col("season") != late), season))
    history = table.read_period(spark, season)
    table.write_periods(players.players_scd_late_season(history, rows, late, season))
    return table.read_period(spark, season)


def actors_scd_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                          as_of: int = 2020) -> DataFrame:
    path = _folder(spark, path, "actors-scd")
    load_actors_scd(spark, data_dir, path, as_of)
    return PeriodTable(path, "current_year", _schema(spark, ACTORS_SCD_DDL)) \
        .read_period(spark, as_of)


def actors_scd_year_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                               year: int = actors.LAST_YEAR) -> DataFrame:
    """Advance the actors history from the stored previous year's partition
    and the stored year snapshot; return the new partition."""
    root = _folder(spark, path, "actors-scd-step")
    actors_path, scd_path = f"{root}/actors", f"{root}/actors_history_scd"
    actor_year_into_table(spark, data_dir, actors_path, year)
    if not PeriodTable(scd_path, "current_year", _schema(spark, ACTORS_SCD_DDL)) \
            .has_period(spark, year - 1):
        load_actors_scd(spark, data_dir, scd_path, year - 1)
    load_actors_scd_year(spark, scd_path, actors_path, year)
    return PeriodTable(scd_path, "current_year", _schema(spark, ACTORS_SCD_DDL)) \
        .read_period(spark, year)


def graph_vertices_into_table(spark: SparkSession, data_dir: str, path: str | None = None
                              ) -> DataFrame:
    """Check and write the vertex table; return it."""
    root = _folder(spark, path, "graph")
    load_vertices(spark, data_dir, f"{root}/vertices")
    return spark.read.parquet(f"{root}/vertices").select("identifier", "type", "properties")


def graph_edges_into_table(spark: SparkSession, data_dir: str, path: str | None = None
                           ) -> DataFrame:
    """Check and write the edge table; return it."""
    root = _folder(spark, path, "graph")
    load_edges(spark, data_dir, f"{root}/edges")
    return spark.read.parquet(f"{root}/edges").select(*EDGE_KEY[:4], "edge_type", "properties")


def player_pair_edges_update(spark: SparkSession, data_dir: str, path: str | None = None,
                                 season: int = 2022) -> DataFrame:
    """Store the edges of the games before ``season``, unless ``path`` has them,
    then write the table with all later games added; return its pair edges
    with their totals as columns."""
    root = _folder(spark, path, "graph-update")
    details, known = inputs.game_details(spark, data_dir), inputs.games(spark, data_dir)
    before = PeriodTable(f"{root}/edges", "edge_type", _schema(spark, EDGES_DDL))
    if not before.exists(spark):
        earlier = known.where(F.col("season") < season).select("game_id")
        before.replace_all(games.graph_edges(details.join(earlier, "game_id", "left_semi")))
    after = PeriodTable(f"{root}/edges-{season}", "edge_type", _schema(spark, EDGES_DDL))
    after.replace_all(games.updated_edges(before.read(spark), details))
    pairs = pair_totals(after.read(spark).where("edge_type != 'plays_in'"))
    return pairs.select("subject_identifier", "object_identifier", "edge_type", "num_games", "subject_points",
                        "object_points")


def fct_into_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Check the fact key and write the fact table by game date; return it."""
    path = _folder(spark, path, "fct-game-details")
    checkpoint_root(spark)
    # Computed once for both the key check and the write.
    fact = games.build_fact(inputs.game_details(spark, data_dir), inputs.games(spark, data_dir),
                            keep=("game_id",)).checkpoint()
    games.write_fact(fact, path)
    columns = fact.drop("game_id")
    return spark.read.schema(columns.schema).parquet(path).select(*columns.columns)


def _datelist_day_into_table(spark: SparkSession, path: str, day: str, date_col: str,
                             backfill: Callable[[str], DataFrame],
                             step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Shared shape of the daily date-list loads: make sure the previous day
    is stored, fold ``day`` from that partition, return the new partition."""
    sample = backfill(day)
    table = PeriodTable(path, date_col, sample.schema)
    prev_day = dt.date.fromisoformat(day) - dt.timedelta(days=1)
    if day > web_activity.LOAD_START and not table.has_period(spark, prev_day):
        table.write_periods(backfill(prev_day.isoformat()))
    prev = table.read_period(spark, prev_day)
    table.write_periods(step(prev))
    return table.read_period(spark, dt.date.fromisoformat(day))


def users_day_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                         day: str = web_activity.LOAD_END) -> DataFrame:
    path = _folder(spark, path, "users-cumulated")
    return _datelist_day_into_table(
        spark, path, day, "date",
        lambda d: web_activity.users_datelist_backfill(spark, data_dir, d, latest_only=True),
        lambda prev: web_activity.users_cumulated_load(spark, data_dir, day, prev=prev))


def users_cumulated_erasure(spark: SparkSession, data_dir: str, path: str | None = None,
                             end: str = web_activity.LOAD_END) -> DataFrame:
    """Erase the users who asked for it from every daily snapshot of the users
    table, which is first filled up to ``end`` if it doesn't exist; return it.

    Later daily loads build on the previous snapshot, so without this an erased
    user would be carried forward for ever.
    """
    path = _folder(spark, path, "users-cumulated")
    table = PeriodTable(path, "date", _schema(spark, "user_id string, date date, dates_active array<date>"))
    if not table.exists(spark):
        table.replace_all(web_activity.users_datelist_backfill(spark, data_dir, end))
    table.erase(spark, web_activity.deletion_requests(spark, data_dir))
    return table.read(spark)


def user_devices_day_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                day: str = web_activity.LOAD_END) -> DataFrame:
    from dimforge.operators.activity import datelist_backfill

    path = _folder(spark, path, "user-devices-cumulated")
    act = web_activity.user_browser_activity(spark, data_dir)
    return _datelist_day_into_table(
        spark, path, day, "curr_date",
        lambda d: datelist_backfill(act, ["user_id", "browser_type"], web_activity.LOAD_START,
                                    d, "device_activity_datelist", "curr_date", latest_only=True),
        lambda prev: web_activity.user_devices_cumulated_load(spark, data_dir, day, prev=prev))


def hosts_day_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                         day: str = web_activity.LOAD_END) -> DataFrame:
    from dimforge.operators.activity import datelist_backfill

    path = _folder(spark, path, "hosts-cumulated")
    act = web_activity.host_activity(spark, data_dir)
    return _datelist_day_into_table(
        spark, path, day, "curr_date",
        lambda d: datelist_backfill(act, ["host"], web_activity.LOAD_START, d,
                                    "host_activity_datelist", "curr_date", newest_first=False,
                                    latest_only=True),
        lambda prev: web_activity.hosts_cumulated_load(spark, data_dir, day, prev=prev))


def user_browser_map_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                day: str = web_activity.LOAD_END) -> DataFrame:
    """Advance each user's map from browser to active days by one day, from the
    stored map of the day before (built first if it is missing)."""
    from dimforge.operators.activity import datelist_map, datelist_map_step

    path = _folder(spark, path, "user-browser-map")
    act = web_activity.user_browser_activity(spark, data_dir)
    columns = ["user_id", "curr_date", "browser_dates"]
    return _datelist_day_into_table(
        spark, path, day, "curr_date",
        lambda d: datelist_map(act, "user_id", "browser_type", d, web_activity.LOAD_START,
                               "browser_dates").select(*columns),
        lambda prev: datelist_map_step(prev, act, "user_id", "browser_type", day,
                                       "browser_dates").select(*columns)).select(*columns)


def user_devices_backfill_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                     end: str = web_activity.LOAD_END, chunk: int = 8
                                     ) -> DataFrame:
    path = _folder(spark, path, "user-devices-backfill")
    load_user_devices_backfill(spark, data_dir, path, end, chunk)
    return spark.read.parquet(path).select("user_id", "browser_type", "curr_date",
                                           "device_activity_datelist")


def hosts_backfill_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                              end: str = web_activity.LOAD_END, chunk: int = 8) -> DataFrame:
    path = _folder(spark, path, "hosts-backfill")
    load_hosts_backfill(spark, data_dir, path, end, chunk)
    return spark.read.parquet(path).select("host", "curr_date", "host_activity_datelist")


ARRAY_METRICS_DDL = ("user_id decimal(38,0), month_start date, metric_name string, "
                     "metric_array array<float>")


def array_metrics_backfill_into_table(spark: SparkSession, data_dir: str,
                                      path: str | None = None,
                                      end: str = web_reduced.AS_OF) -> DataFrame:
    """Write the monthly arrays partitioned by month_start; return them."""
    path = _folder(spark, path, "array-metrics")
    table = PeriodTable(path, "month_start", _schema(spark, ARRAY_METRICS_DDL))
    table.write_periods(web_reduced.array_metrics_backfill(spark, data_dir, end))
    return table.read(spark)


def _days_to_load(spark: SparkSession, table: PeriodTable, array_col: str, day: str,
                  where: str = "true") -> list[str]:
    """The days up to ``day`` that a month's arrays lack, and ``day`` itself.

    Every load brings all arrays of the month to its own day, so their greatest
    length tells the last day loaded; none for a month without rows.
    """
    end = dt.date.fromisoformat(day)
    month = end.replace(day=1)
    slots = table.read_period(spark, month).where(where).agg(F.max(F.size(array_col))).first()[0]
    missing = range(slots, end.day - 1) if slots else ()
    return [*(month.replace(day=i + 1).isoformat() for i in missing), day]


def array_metrics_day_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                 day: str = web_reduced.AS_OF) -> DataFrame:
    """Upsert one day into array_metrics (days of the month before it that
    are missing are loaded first); return the month's rows."""
    path = _folder(spark, path, "array-metrics-daily")
    table = PeriodTable(path, "month_start", _schema(spark, ARRAY_METRICS_DDL))
    month = dt.date.fromisoformat(day).replace(day=1)
    if day > web_reduced.LOAD_START and not table.has_period(spark, month):
        before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
        table.write_periods(web_reduced.array_metrics_backfill(spark, data_dir, before)
                            .where(F.col("month_start") == F.lit(month)))
    for each in _days_to_load(spark, table, "metric_array", day, "metric_name = 'site_hits'"):
        upsert_array_metrics(spark, data_dir, path, each)
    return table.read_period(spark, month)


HOST_REDUCED_DDL = "host string, month date, hit_array array<int>, unique_visitors array<int>"


def host_activity_day_into_table(spark: SparkSession, data_dir: str, path: str | None = None,
                                 day: str = web_reduced.AS_OF) -> DataFrame:
    """Upsert one day into host_activity_reduced on (host, month) and return
    the month's rows; a rerun of the day gives the same rows.  Days of the
    month before it that are missing are loaded first."""
    path = _folder(spark, path, "host-activity-reduced")
    table = PeriodTable(path, "month", _schema(spark, HOST_REDUCED_DDL))
    month = dt.date.fromisoformat(day).replace(day=1)
    for each in _days_to_load(spark, table, "hit_array", day):
        # Without the month's state it is rebuilt from the log for the days before.
        prev = table.read_period(spark, month) if table.has_period(spark, month) else None
        loaded = web_reduced.host_activity_reduced_load(spark, data_dir, each, prev=prev)
        table.write_periods(loaded.where(F.col("month") == F.lit(month)))
    return table.read_period(spark, month)


def entities_into_table(spark: SparkSession, data_dir: str, path: str | None = None
                        ) -> DataFrame:
    """Write the entity table partitioned by source and return it."""
    from dimforge.plans.entities import shared_schema_entity_union, write_entities

    path = _folder(spark, path, "entities")
    write_entities(shared_schema_entity_union(spark, data_dir), path)
    return spark.read.parquet(path).select("source", "identifier", "name", "other_properties")


# --- daily date lists kept in bucketed tables ------------------------------------------

def load_datelist_day_bucketed(spark: SparkSession, table, activity: DataFrame, keys: list[str],
                               day: str, dates_col: str, newest_first: bool) -> None:
    """Fold ``day`` into a date-list table bucketed on ``keys``: yesterday's
    partition is read bucket by bucket and joined with the day's activity,
    which is the only side shuffled."""
    from dimforge.operators.activity import datelist_step

    table.create(spark)
    prev_day = dt.date.fromisoformat(day) - dt.timedelta(days=1)
    prev = table.read_previous(spark, prev_day, day <= web_activity.LOAD_START)
    table.write_periods(datelist_step(prev, activity, keys, day, dates_col, table.period_col,
                                      newest_first=newest_first))
    table.mark_complete(spark, day)


def hosts_bucketed_table(spark: SparkSession, name: str, path: str,
                         buckets: int = 16):
    from dimforge.sources.tables import BucketedPeriodTable

    return BucketedPeriodTable(name, path, "curr_date", ("host",), buckets, _schema(
        spark, "host string, curr_date date, host_activity_datelist array<date>"))


def user_devices_bucketed_table(spark: SparkSession, name: str, path: str,
                                buckets: int = 16):
    from dimforge.sources.tables import BucketedPeriodTable

    return BucketedPeriodTable(name, path, "curr_date", ("user_id", "browser_type"), buckets,
                               _schema(spark, "user_id decimal(38,0), browser_type string, "
                                              "curr_date date, "
                                              "device_activity_datelist array<date>"))


def load_hosts_day_bucketed(spark: SparkSession, data_dir: str, table, day: str) -> None:
    """Daily per-host date-list load into a bucketed table."""
    load_datelist_day_bucketed(spark, table, web_activity.host_activity(spark, data_dir),
                               ["host"], day, "host_activity_datelist", newest_first=False)


def load_user_devices_day_bucketed(spark: SparkSession, data_dir: str, table, day: str) -> None:
    """Daily per-user, per-browser date-list load into a bucketed table."""
    load_datelist_day_bucketed(spark, table, web_activity.user_browser_activity(spark, data_dir),
                               ["user_id", "browser_type"], day, "device_activity_datelist",
                               newest_first=True)


def players_bucketed_table(spark: SparkSession, name: str, path: str, buckets: int = 16):
    from dimforge.sources.tables import BucketedPeriodTable

    return BucketedPeriodTable(name, path, "current_season", ("player_name",), buckets,
                               players.empty_players(spark).schema)


def actors_bucketed_table(spark: SparkSession, name: str, path: str, buckets: int = 16):
    from dimforge.sources.tables import BucketedPeriodTable

    return BucketedPeriodTable(name, path, "current_year", ("actorid",), buckets,
                               actors.empty_actors(spark).schema)


def load_players_season_bucketed(spark: SparkSession, data_dir: str, table, season: int) -> None:
    """Season load into a players table bucketed on player_name: the previous
    season is read in place and only the season's rows are shuffled."""
    table.create(spark)
    prev = table.read_previous(spark, season - 1, season <= players.FIRST_SEASON)
    table.write_periods(players.players_cumulate_step(spark, data_dir, season, prev=prev))
    table.mark_complete(spark, season)


def load_actor_year_bucketed(spark: SparkSession, data_dir: str, table, year: int) -> None:
    """Year load into an actors table bucketed on actorid."""
    table.create(spark)
    prev = table.read_previous(spark, year - 1, year <= actors.FIRST_YEAR)
    table.write_periods(actors.actors_cumulate_step(spark, data_dir, year, prev=prev))
    table.mark_complete(spark, year)
