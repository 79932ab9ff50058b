"""Cross-source views: one entity table over players, actors and teams, and
the period ranges of the periodic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.cumulative import period_profile
from dimforge.operators.graph import text_map, union_shared_schema
from dimforge.plans import inputs

SOURCES = ("player", "actor", "team")


def _latest_present(col: str, order: str):
    """Value of ``col`` on the latest ``order`` where it is not NULL."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def player_entities(seasons: DataFrame) -> DataFrame:
    """Players keyed by name, with country and college from their latest
    season that has a value."""
    per = seasons.groupBy("player_name").agg(_latest_present("country", "season").alias("country"),
                                             _latest_present("college", "season").alias("college"))
    return per.select(F.col("player_name").alias("identifier"), F.col("player_name").alias("name"),
                      text_map({"country": F.col("country"), "college": F.col("college")})
                      .alias("other_properties"))


def actor_entities(films: DataFrame) -> DataFrame:
    """Actors keyed by id, named by the greatest name of their latest year,
    with their first and last film years."""
    per = films.groupBy("actorid").agg(
        F.max(F.struct("year", "actor")).alias("__latest"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return per.select(F.col("actorid").alias("identifier"), F.col("__latest.actor").alias("name"),
                      text_map({"first_year": F.col("first_year"),
                                "last_year": F.col("last_year")}).alias("other_properties"))


def team_entities(teams: DataFrame) -> DataFrame:
    """Teams keyed by id from the copy with the smallest arena."""
    per = teams.groupBy("team_id").agg(F.min(F.struct(
        "arena", "abbreviation", "city", "nickname")).alias("__t"))
    return per.select(F.col("team_id").cast("string").alias("identifier"),
                      F.col("__t.nickname").alias("name"),
                      text_map({"abbreviation": F.col("__t.abbreviation"),
                                "city": F.col("__t.city"),
                                "arena": F.col("__t.arena")}).alias("other_properties"))


def shared_schema_entity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, actors and teams mapped to one (source, identifier, name,
    other_properties) table."""
    return union_shared_schema({
        "player": player_entities(inputs.player_seasons(spark, data_dir)),
        "actor": actor_entities(inputs.actor_films(spark, data_dir)),
        "team": team_entities(inputs.teams(spark, data_dir)),
    }, SOURCES)


def write_entities(entities: DataFrame, target: str) -> None:
    """Write the entity table partitioned by source (each source replaces
    only its own partition)."""
    (entities.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source").parquet(target))


def period_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and distinct periods and row counts of each periodic
    source, to pick backfill bounds."""
    raw = inputs.raw
    parts = [
        period_profile(raw(spark, data_dir, "player_seasons"), F.col("season"), "player_seasons"),
        period_profile(raw(spark, data_dir, "actor_films"), F.col("year"), "actor_films"),
        period_profile(raw(spark, data_dir, "games"), F.col("season"), "games"),
        period_profile(inputs.parse_hits(raw(spark, data_dir, "web_events")),
                       F.col("event_date"), "web_events"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
