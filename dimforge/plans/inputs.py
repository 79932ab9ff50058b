"""Typed views of the raw inputs shared by the jobs.

Each function reads one table of a data folder (``<name>.parquet``) and
applies the parsing every job agrees on, so a rule such as "which event times
are readable" lives in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import event_ts_from_text, utc_date
from dimforge.operators.facts import all_columns_ascending, dedup
from dimforge.sources.readers import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def parse_hits(raw_hits: DataFrame) -> DataFrame:
    """Raw hits with ``event_ts`` (UTC instant) and ``event_date`` (UTC day)
    added; both are NULL when ``event_time`` is unreadable."""
    with_ts = raw_hits.withColumn("event_ts", event_ts_from_text("event_time"))
    return with_ts.withColumn("event_date", utc_date("event_ts"))


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web hits with readable event times, repeats and anonymous hits kept."""
    return parse_hits(raw(spark, data_dir, "web_events")).where(F.col("event_date").isNotNull())


def known_user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable hits of identified users (the basis of per-user activity)."""
    return hits(spark, data_dir).where(F.col("user_id").isNotNull())


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "devices")


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key.  Rows agreeing on the key are expected to be copies;
    should they differ, the first in full-row order is kept, so the choice
    never depends on input order or partitioning."""
    return dedup(df, keys, all_columns_ascending(df))


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player seasons, one row per (player_name, season)."""
    return one_per_key(raw(spark, data_dir, "player_seasons"), ["player_name", "season"])


def actor_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film credits, one row per (actorid, filmid)."""
    return one_per_key(raw(spark, data_dir, "actor_films"), ["actorid", "filmid"])


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, one row per game_id."""
    return one_per_key(raw(spark, data_dir, "games"), ["game_id"])


def game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "game_details")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "teams")


def product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "product_events")
