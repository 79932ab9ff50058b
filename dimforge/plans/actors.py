"""Actors: the cumulative yearly films dimension (1970-2021), its type-2
history of quality class and activity, and the as-of view of film credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import bucketize
from dimforge.operators.cumulative import (
    CumulativeSpec,
    cumulate_backfill,
    cumulate_step,
    state_transitions,
)
from dimforge.operators.scd import Scd2Names, scd2_as_of_join, scd2_backfill, scd2_incremental
from dimforge.plans import inputs
from dimforge.sources.schemas import FILM

FIRST_YEAR = 1970
LAST_YEAR = 2021

# Quality class from the year's average rating: first bar strictly exceeded wins.
QUALITY_CLASSES = ((8, "star"), (7, "good"), (6, "average"))
QUALITY_DEFAULT = "bad"

ACTORS = CumulativeSpec(
    keys=("actorid",), period_col="year", snapshot_col="current_year", history_col="films",
    element_type=FILM, static=("actor",), class_col="quality_class")

SCD_NAMES = Scd2Names(start="start_date", end="end_date", current="current_year")
TRACKED = ("quality_class", "is_active")
SNAPSHOT_COLUMNS = ("actorid", "actor", "current_year", "films", "quality_class", "is_active")


def actor_periods(films: DataFrame) -> DataFrame:
    """One row per actor and year: the year's films (ordered by film, votes,
    rating, filmid), the greatest name credited that year, and the class of
    the year's average rating.

    Ratings are averaged as the one-decimal numbers they print as (decimal
    arithmetic), so an average of exactly 8.0 is not 'star'.
    """
    film = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILM.fields])
    per = films.groupBy("actorid", "year").agg(
        F.max("actor").alias("actor"),
        F.sort_array(F.collect_list(film)).alias("__elements"),
        F.avg(F.col("rating").cast("decimal(3,1)")).alias("__avg"))
    return per.withColumn("__class", bucketize("__avg", QUALITY_CLASSES, QUALITY_DEFAULT))


def actors_periods_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-(actor, year) rows both the step and the backfill consume."""
    return actor_periods(inputs.actor_films(spark, data_dir))


_periods = actors_periods_frame


def actors_full_years_load(spark: SparkSession, data_dir: str, start: int = FIRST_YEAR,
                           end: int = LAST_YEAR) -> DataFrame:
    """Every yearly actors snapshot, as looping the yearly step would give."""
    return cumulate_backfill(_periods(spark, data_dir), ACTORS, start, end) \
        .select(*SNAPSHOT_COLUMNS)


def actors_snapshot(spark: SparkSession, data_dir: str, year: int,
                    with_history: bool = True) -> DataFrame:
    """The actors snapshot of one year (without the films array when
    ``with_history`` is false)."""
    return cumulate_backfill(_periods(spark, data_dir), ACTORS, FIRST_YEAR, year,
                             latest_only=True, with_history=with_history)


def empty_actors(spark: SparkSession) -> DataFrame:
    ddl = ("actorid string, actor string, current_year int, "
           "films array<struct<film:string,votes:int,rating:float,filmid:string>>, "
           "quality_class string, is_active boolean")
    return spark.createDataFrame([], ddl)


def actors_cumulate_step(spark: SparkSession, data_dir: str, year: int = LAST_YEAR,
                         prev: DataFrame | None = None) -> DataFrame:
    """The actors snapshot of ``year`` from the previous year's snapshot
    (rebuilt by the backfill when not given) and that year's films."""
    if prev is None:
        prev = (empty_actors(spark) if year <= FIRST_YEAR
                else actors_snapshot(spark, data_dir, year - 1))
    return cumulate_step(prev, _periods(spark, data_dir), ACTORS, year).select(*SNAPSHOT_COLUMNS)


def actors_history_scd_backfill(spark: SparkSession, data_dir: str,
                                as_of: int = 2020) -> DataFrame:
    """Type-2 history of quality class and activity up to ``as_of``; the name
    is the one of the streak's last year."""
    snaps = cumulate_backfill(_periods(spark, data_dir), ACTORS, FIRST_YEAR, as_of,
                              with_history=False)
    return scd2_backfill(snaps, ["actorid"], TRACKED, "current_year", as_of, carry=["actor"],
                         names=SCD_NAMES)


def actors_history_scd_incremental(spark: SparkSession, data_dir: str, year: int = LAST_YEAR,
                                   prev: DataFrame | None = None) -> DataFrame:
    """Advance the actors history by one year from last year's history and
    this year's snapshot alone."""
    # One backfill of class and activity feeds both inputs, so the source is
    # aggregated once and its shuffle is reused.
    snaps = cumulate_backfill(_periods(spark, data_dir), ACTORS, FIRST_YEAR, year,
                              with_history=False)
    if prev is None:
        prev = scd2_backfill(snaps, ["actorid"], TRACKED, "current_year", year - 1,
                             carry=["actor"], names=SCD_NAMES)
    snap = snaps.where(F.col("current_year") == year)
    out = scd2_incremental(prev, snap, ["actorid"], TRACKED, year, carry=["actor"],
                           names=SCD_NAMES)
    return out.select("actorid", "actor", "quality_class", "is_active", "start_date",
                      "end_date", "current_year")


def actor_films_as_of_quality(spark: SparkSession, data_dir: str,
                              as_of: int = LAST_YEAR) -> DataFrame:
    """Each credit with the actor's class and activity valid in its year."""
    credits = inputs.actor_films(spark, data_dir).select("actorid", "filmid", "year")
    history = actors_history_scd_incremental(spark, data_dir, as_of)
    return scd2_as_of_join(credits, history, ["actorid"], "year",
                           ["quality_class", "is_active"], SCD_NAMES)


def actor_quality_transitions(spark: SparkSession, data_dir: str,
                              end: int = LAST_YEAR) -> DataFrame:
    """Years in which an actor's quality class changed."""
    snaps = cumulate_backfill(_periods(spark, data_dir), ACTORS, FIRST_YEAR, end,
                              with_history=False)
    t = state_transitions(snaps, ["actorid"], "current_year", "quality_class",
                          carry=["actor", "is_active"], period_out="year")
    return t.select("actorid", "year", "actor", "previous_class", "current_class", "is_active")


def actors_films_flatten(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """The actors snapshot of ``year`` back to one row per actor and film,
    with the film's 1-based position in the actor's history.

    The name and class ride along at actor grain, so one actor's rows stay
    together; the positions let the history be rebuilt exactly.
    """
    snap = actors_snapshot(spark, data_dir, year)
    exploded = snap.select("actorid", "actor", "quality_class", "is_active",
                           F.posexplode("films").alias("pos", "f"))
    return exploded.select("actorid", "actor", (F.col("pos") + 1).alias("position"),
                           "f.film", "f.votes", "f.rating", "f.filmid", "quality_class",
                           "is_active")
