"""Game facts beside the scoring class that a player had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.reduced import reduced_backfill, reduced_by_dimension
from dimforge.operators.scd import scd2_as_of_join
from dimforge.plans import games, inputs, players
from dimforge.session import fresh_folder


def class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players type-2 history under the player ids of the box scores."""
    ids = inputs.one_per_key(inputs.raw(spark, data_dir, "player_ids"), ["player_id"])
    return ids.select("player_id", "player_name").join(
        players.players_scd_incremental(spark, data_dir), "player_name").drop("player_name")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each (game, team, player) of a known game."""
    played = games.game_details_dedup(spark, data_dir).select("game_id", "team_id", "player_id", "pts")
    return played.join(inputs.games(spark, data_dir).select("game_id", "season", "game_date_est"), "game_id")


def player_game_scoring_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player-game fact with the scoring class and activity valid in the
    game's season; both are NULL for a player without history then."""
    facts = _facts(spark, data_dir).select("game_id", "team_id", "player_id", "season", "pts")
    return scd2_as_of_join(facts, class_history(spark, data_dir), ["player_id"], "season",
                           players.TRACKED, players.SCD_NAMES)


def yearly_points_by_scoring_class(spark: SparkSession, data_dir: str, path: str | None = None
                                   ) -> DataFrame:
    """Daily points by calendar year and scoring class, one array slot per day.

    Each player's year is stored as one array, in a table partitioned by year.
    The class is that of the season under way on January 1 and holds all year.
    """
    path = path or f"{fresh_folder(spark, 'yearly-points')}/player_points"
    daily = _facts(spark, data_dir).groupBy("player_id", "game_date_est").agg(F.sum("pts").alias("pts"))
    # No last day: arrays cover whole years.
    arrays = reduced_backfill(daily, ["player_id"], "game_date_est", {"points_array": F.col("pts")},
                              "9999-12-31", "year", "year_start", "bigint")
    arrays.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("year_start").parquet(path)
    stored = spark.read.schema(arrays.schema).parquet(path)
    history = class_history(spark, data_dir).select(
        "player_id", "scoring_class",
        F.make_date(F.col("start_season") + 1, F.lit(1), F.lit(1)).alias("valid_from"),
        F.make_date(F.col("end_season") + 1, F.lit(12), F.lit(31)).alias("valid_to"))
    totals = reduced_by_dimension(stored, history, ["player_id"], ["scoring_class"], "year_start",
                                  "points_array", "valid_from", "valid_to", grain="year",
                                  out="points_array")
    return totals.select("year_start", "scoring_class", F.col("users").alias("players"), "points_array")
