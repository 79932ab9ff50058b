"""Players: the cumulative season dimension, its type-2 history, and the
type-0, type-1 and type-3 views of player attributes (seasons 1996-2022)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import bucketize
from dimforge.operators.cumulative import (
    CumulativeSpec,
    cumulate_backfill,
    cumulate_step,
    flatten_history,
    history_ratio,
    period_spine,
    state_transitions,
)
from dimforge.operators.scd import (
    Scd2Names,
    scd0_fixed,
    scd1_latest,
    scd2_backfill,
    scd2_incremental,
    scd2_late_period,
    scd2_open_ended,
    scd3_current_prior,
)
from dimforge.plans import inputs
from dimforge.sources.schemas import PLAYER_SEASON_STATS

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Scoring class from points per game: first bar strictly exceeded wins.
SCORING_CLASSES = ((20, "star"), (15, "good"), (10, "average"))
SCORING_DEFAULT = "bad"

ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
DESCRIPTIVE = ("height", "weight", "college", "country", "draft_year", "draft_round",
               "draft_number")

PLAYERS = CumulativeSpec(
    keys=("player_name",), period_col="season", snapshot_col="current_season",
    history_col="season_stats", element_type=PLAYER_SEASON_STATS, static=ATTRIBUTES,
    class_col="scoring_class", since_col="years_since_last_season")

SCD_NAMES = Scd2Names(start="start_season", end="end_season", current="current_season")
TRACKED = ("scoring_class", "is_active")


def player_periods(seasons: DataFrame) -> DataFrame:
    """One row per player and season: that season's stats element, the
    attributes and the scoring class the season earns."""
    element = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in PLAYER_SEASON_STATS.fields])
    return seasons.select(
        "player_name", "season", *ATTRIBUTES, F.array(element).alias("__elements"),
        bucketize("pts", SCORING_CLASSES, SCORING_DEFAULT).alias("__class"))


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_periods(inputs.player_seasons(spark, data_dir))


def players_cumulate_backfill(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON,
                              end: int = LAST_SEASON) -> DataFrame:
    """Every season's players snapshot in one pass."""
    return cumulate_backfill(_periods(spark, data_dir), PLAYERS, start, end)


def players_snapshot(spark: SparkSession, data_dir: str, season: int,
                     with_history: bool = True) -> DataFrame:
    return cumulate_backfill(_periods(spark, data_dir), PLAYERS, FIRST_SEASON, season,
                             latest_only=True, with_history=with_history)


def empty_players(spark: SparkSession) -> DataFrame:
    ddl = ("player_name string, current_season int, height string, college string, "
           "country string, draft_year string, draft_round string, draft_number string, "
           "season_stats array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>, "
           "scoring_class string, years_since_last_season int, is_active boolean")
    return spark.createDataFrame([], ddl)


def players_cumulate_step(spark: SparkSession, data_dir: str, season: int = LAST_SEASON,
                          prev: DataFrame | None = None) -> DataFrame:
    """The players snapshot of ``season`` from the previous season's snapshot
    (rebuilt by the backfill when not given) and that season's rows."""
    if prev is None:
        prev = (empty_players(spark) if season <= FIRST_SEASON
                else players_snapshot(spark, data_dir, season - 1))
    return cumulate_step(prev, _periods(spark, data_dir), PLAYERS, season)


def players_scd_backfill(spark: SparkSession, data_dir: str, as_of: int = 2021) -> DataFrame:
    """Type-2 history of scoring class and activity up to ``as_of``."""
    snaps = cumulate_backfill(_periods(spark, data_dir), PLAYERS, FIRST_SEASON, as_of,
                              with_history=False)
    return scd2_backfill(snaps, ["player_name"], TRACKED, "current_season", as_of,
                         names=SCD_NAMES)


def players_scd_incremental(spark: SparkSession, data_dir: str, season: int = LAST_SEASON,
                            prev: DataFrame | None = None) -> DataFrame:
    """Advance the type-2 history by one season from last season's history
    and this season's snapshot alone."""
    # One backfill of class and activity feeds both inputs, so the source is
    # aggregated once and its shuffle is reused.
    snaps = cumulate_backfill(_periods(spark, data_dir), PLAYERS, FIRST_SEASON, season,
                              with_history=False)
    if prev is None:
        prev = scd2_backfill(snaps, ["player_name"], TRACKED, "current_season", season - 1,
                             names=SCD_NAMES)
    snap = snaps.where(F.col("current_season") == season)
    return scd2_incremental(prev, snap, ["player_name"], TRACKED, season, names=SCD_NAMES) \
        .select("player_name", "scoring_class", "is_active", "start_season", "end_season",
                "current_season")


def seasons_history(seasons: DataFrame, as_of: int = LAST_SEASON) -> DataFrame:
    """The type-2 history that the given season rows make, as of ``as_of``."""
    snaps = cumulate_backfill(player_periods(seasons), PLAYERS, FIRST_SEASON, as_of, with_history=False)
    return scd2_backfill(snaps, ["player_name"], TRACKED, "current_season", as_of, names=SCD_NAMES)


def players_scd_late_season(history: DataFrame, late: DataFrame, season: int, as_of: int = LAST_SEASON) -> DataFrame:
    """The type-2 history after the rows of a past ``season`` arrive late; only
    the players in them are corrected."""
    rows = player_periods(inputs.one_per_key(late.where(F.col("season") == season), ["player_name", "season"]))
    return scd2_late_period(history, rows.withColumnRenamed("__class", "scoring_class"), ["player_name"],
                            ["scoring_class"], "is_active", season, as_of, SCD_NAMES)


def players_scd_current_view(spark: SparkSession, data_dir: str,
                             as_of: int = LAST_SEASON) -> DataFrame:
    """The type-2 history with open rows flagged current and an open end."""
    scd = players_scd_incremental(spark, data_dir, as_of)
    return scd2_open_ended(scd, as_of, SCD_NAMES).select(
        "player_name", "scoring_class", "is_active", "start_season", "end_season", "is_current")


def players_history_flatten(spark: SparkSession, data_dir: str,
                            season: int = LAST_SEASON) -> DataFrame:
    """The latest snapshot back to one row per player and season played."""
    snap = players_snapshot(spark, data_dir, season)
    return flatten_history(snap, ["player_name"], "season_stats", keep=ATTRIBUTES)


def player_improvement_ratio(spark: SparkSession, data_dir: str,
                             season: int = LAST_SEASON) -> DataFrame:
    """Latest season's points per game over the first season's."""
    snap = players_snapshot(spark, data_dir, season)
    r = history_ratio(snap, "season_stats", "pts", "first_pts", "latest_pts", "improvement")
    return r.select("player_name", "first_pts", "latest_pts", "improvement", "scoring_class")


def player_season_spine(spark: SparkSession, data_dir: str, end: int = LAST_SEASON) -> DataFrame:
    """Every player and season from the first season through ``end``."""
    return period_spine(inputs.player_seasons(spark, data_dir), ["player_name"], "season", end)


def player_class_transitions(spark: SparkSession, data_dir: str,
                             end: int = LAST_SEASON) -> DataFrame:
    """Seasons in which a player's scoring class changed."""
    snaps = cumulate_backfill(_periods(spark, data_dir), PLAYERS, FIRST_SEASON, end,
                              with_history=False)
    t = state_transitions(snaps, ["player_name"], "current_season", "scoring_class",
                          carry=["is_active"], period_out="season")
    return t.select("player_name", "season", "previous_class", "current_class", "is_active")


def player_original_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 0: attributes as first recorded."""
    return scd0_fixed(inputs.player_seasons(spark, data_dir), ["player_name"], DESCRIPTIVE,
                      "season", order_out="first_season")


def player_latest_attributes(spark: SparkSession, data_dir: str,
                             as_of: int = LAST_SEASON) -> DataFrame:
    """Type 1: attributes as of the latest season at or before ``as_of``."""
    return scd1_latest(inputs.player_seasons(spark, data_dir), ["player_name"], DESCRIPTIVE,
                       "season", as_of=as_of, order_out="last_season")


def player_college_current_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3: current, previous and original college in one row."""
    return scd3_current_prior(inputs.player_seasons(spark, data_dir), ["player_name"],
                              "college", "season")
