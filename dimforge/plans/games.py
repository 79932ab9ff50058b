"""Box scores: deduplication, the player-game fact table, the property graph
of games, players and teams, and the bucketed game join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions import mmss_to_minutes
from dimforge.operators.checks import check_primary_key, fail_if_any
from dimforge.operators.facts import (
    all_columns_ascending,
    conditional_rate,
    dedup,
    enrich,
    extract_flags,
)
from dimforge.operators.graph import (
    EDGE_COLUMNS,
    cooccurrence_totals,
    edge_property_aggregate,
    edges_cooccurrence,
    edges_from_facts,
    edges_membership,
    enforce_domain,
    merge_pair_edges,
    vertices_from_aggregate,
    vertices_from_dimension,
    vertices_from_rows,
)
from dimforge.plans import inputs

DETAIL_KEY = ("game_id", "team_id", "player_id")
VERTEX_TYPES = ("game", "player", "team")
EDGE_TYPES = ("plays_in", "shares_team", "plays_against")

# Comment codes that mark a player who did not take the floor.
NOT_PLAYING_CODES = {"dim_did_not_play": "DNP", "dim_did_not_dress": "DND",
                     "dim_not_with_team": "NWT"}

BOX_SCORE_COUNTS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
                    "stl", "blk")


def dedup_details(details: DataFrame) -> DataFrame:
    """One box-score row per (game, team, player): the row that sorts first
    on every column in table order, so the choice never depends on input
    order and a second run changes nothing."""
    return dedup(details, DETAIL_KEY, all_columns_ascending(details))


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box scores with one row per (game, team, player); rows of games
    missing from the games table are kept."""
    return dedup_details(inputs.game_details(spark, data_dir))


def game_details_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score rows the fact load leaves out, each with its reason: rows
    beyond the first of their (game, team, player) key ('repeated key'), and
    kept rows whose game is not in the games table ('unknown game')."""
    details = inputs.game_details(spark, data_dir)
    w = Window.partitionBy(*DETAIL_KEY).orderBy(*all_columns_ascending(details))
    ranked = details.withColumn("__rank", F.row_number().over(w))
    repeated = ranked.where(F.col("__rank") > 1).drop("__rank") \
        .withColumn("reason", F.lit("repeated key"))
    known = inputs.games(spark, data_dir).select("game_id")
    unknown = ranked.where(F.col("__rank") == 1).drop("__rank") \
        .join(known, "game_id", "left_anti").withColumn("reason", F.lit("unknown game"))
    return repeated.unionByName(unknown).select(*details.columns, "reason")


def build_fact(details: DataFrame, games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Player-game facts: deduplicated details inner-joined to games, with
    the at-home flag, not-playing flags, parsed minutes and dim_/m_ names.
    ``keep`` names columns of the details to put in front as they are."""
    d = dedup_details(details)
    g = games.select("game_id", "game_date_est", "season", "home_team_id")
    joined = enrich(d, g, ["game_id"], "inner", strategy="broadcast")
    j = extract_flags(joined, "comment", NOT_PLAYING_CODES)
    return j.select(
        *keep, F.col("game_date_est").alias("dim_game_date"), F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"), F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *NOT_PLAYING_CODES.keys(),
        mmss_to_minutes("min").alias("m_minutes"),
        *[F.col(c).alias(f"m_{c}") for c in BOX_SCORE_COUNTS],
        F.col("to").alias("m_turnovers"), F.col("pf").alias("m_pf"), F.col("pts").alias("m_pts"),
        F.col("plus_minus").alias("m_plus_minus"))


FACT_KEY = ("game_id", "dim_team_id", "dim_player_id")
FACT_REQUIRED = ("dim_game_date", "dim_team_id", "dim_player_id")


def fct_game_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-game fact table (see ``build_fact``); ``write_fact`` checks
    its key and writes it by game date."""
    return build_fact(inputs.game_details(spark, data_dir), inputs.games(spark, data_dir))


def write_fact(fact: DataFrame, target: str) -> None:
    """Check facts that still have their ``game_id``, then write them without
    it, partitioned by game date.  No game, team and player may repeat, and
    date, team and player must be there; a player may have two games a day."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FACT_REQUIRED])
    fail_if_any(fact.where(missing).select("game_id", *FACT_REQUIRED), "facts without date, team or player")
    fail_if_any(check_primary_key(fact.select(*FACT_KEY), FACT_KEY), "fact key")
    (fact.drop("game_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dim_game_date").parquet(target))


def player_bail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player name: games, games marked not with team, and their share."""
    fact = fct_game_details_load(spark, data_dir)
    r = conditional_rate(fact, ["dim_player_name"], F.col("dim_not_with_team"),
                         "num_games", "bailed_num", "bailed_percent")
    return r.select("dim_player_name", "num_games", "bailed_num",
                    F.col("bailed_percent").cast("double"))


def game_details_key_check(spark: SparkSession, data_dir: str, strict: bool = False
                           ) -> DataFrame:
    """Keys of (game, team, player) that repeat or have a NULL part."""
    found = check_primary_key(inputs.game_details(spark, data_dir), DETAIL_KEY)
    return fail_if_any(found, "game_details key") if strict else found


# --- property graph ------------------------------------------------------------

def game_vertices(games: DataFrame) -> DataFrame:
    """One vertex per game with both scores and the winning team (the home
    team when it won, otherwise - a NULL result too - the visitor)."""
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")) \
        .otherwise(F.col("visitor_team_id"))
    return vertices_from_rows(games, "game_id", "game",
                              {"pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"),
                               "winning_team": winner})


def player_vertices(details: DataFrame) -> DataFrame:
    """One vertex per player over all box-score rows, repeats included."""
    return vertices_from_aggregate(details, "player_id", "player", {
        "player_name": F.max("player_name"), "number_of_games": F.count("*"),
        "total_points": F.sum("pts"), "teams": F.sort_array(F.collect_set("team_id"))})


def team_vertices(teams: DataFrame) -> DataFrame:
    """One vertex per team, from the copy with the smallest arena."""
    return vertices_from_dimension(
        teams, "team_id", "team",
        {"abbreviation": "abbreviation", "nickname": "nickname", "city": "city",
         "arena": "arena", "year_founded": "yearfounded"},
        order_by=["arena"])


def graph_vertices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table: one vertex per game, player and team."""
    v = (game_vertices(inputs.games(spark, data_dir))
         .unionByName(player_vertices(inputs.game_details(spark, data_dir)))
         .unionByName(team_vertices(inputs.teams(spark, data_dir))))
    return enforce_domain(v, "type", VERTEX_TYPES)


def one_row_per_player_game(details: DataFrame) -> DataFrame:
    """One box-score row per (game, player): most points (NULL lowest), then
    smallest team, then smallest start position (NULL last), then the rest
    of the row for a total order."""
    order = [F.col("pts").desc_nulls_last(), F.col("team_id").asc_nulls_last(),
             F.col("start_position").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in details.columns
              if c not in ("pts", "team_id", "start_position")]
    return dedup(details, ["game_id", "player_id"], order)


def plays_in_edges(kept: DataFrame) -> DataFrame:
    """Player-in-game edges from box scores with one row per (game, player)."""
    return edges_from_facts(kept, "player_id", "player", "game_id", "game", "plays_in", {
        "start_position": F.col("start_position"), "pts": F.col("pts"),
        "team_id": F.col("team_id"), "team_abbreviation": F.col("team_abbreviation")})


def graph_edges(details: DataFrame) -> DataFrame:
    """Player-in-game edges and player-pair edges from box scores, after
    keeping one row per (game, player)."""
    kept = one_row_per_player_game(details).select(
        "game_id", "player_id", "team_id", "team_abbreviation", "start_position", "pts")
    plays_in = plays_in_edges(kept)
    pairs = edges_cooccurrence(kept, "game_id", "player_id", "team_id", "pts", "player",
                               "shares_team", "plays_against")
    return enforce_domain(plays_in.unionByName(pairs), "edge_type", EDGE_TYPES) \
        .select(*EDGE_COLUMNS)


def graph_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge table: player-in-game edges and teammate / opponent pair edges."""
    return graph_edges(inputs.game_details(spark, data_dir))


def updated_edges(stored: DataFrame, details: DataFrame) -> DataFrame:
    """The edge table after the games in ``details`` that it doesn't have yet.

    The stored player-in-game edges tell which games are in it.  Only players of
    new games are paired; their pairs' totals are added to the stored ones.
    """
    is_pair = F.col("edge_type") != "plays_in"
    known = stored.where(~is_pair).select(F.col("object_identifier").cast("long").alias("game_id")).distinct()
    new = graph_edges(details.join(known, "game_id", "left_anti"))
    pairs = merge_pair_edges(stored.where(is_pair), new.where(is_pair))
    return stored.where(~is_pair).unionByName(new.where(~is_pair)).unionByName(pairs)


def player_max_game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player name, the most points scored in one game, via the graph:
    only player vertices and player-in-game edges are built, as no other edge
    has points."""
    details = inputs.game_details(spark, data_dir)
    return edge_property_aggregate(player_vertices(details),
                                   plays_in_edges(one_row_per_player_game(details)), "player",
                                   "player_name", "pts")


def player_neighbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player-pair edge beside the subject's career totals and rates."""
    details = inputs.game_details(spark, data_dir)
    e = cooccurrence_totals(one_row_per_player_game(details), "game_id", "player_id", "team_id", "pts",
                            "shares_team", "plays_against")
    verts = player_vertices(details).select(
        F.col("identifier").alias("subject_identifier"),
        F.get_json_object("properties", "$.player_name").alias("subject_name"),
        F.get_json_object("properties", "$.number_of_games").cast("bigint").alias("career_games"),
        F.get_json_object("properties", "$.total_points").cast("bigint").alias("career_points"))
    j = e.join(verts, "subject_identifier", "inner")

    def ratio(num, den):
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))

    return j.select("subject_identifier", "object_identifier", "edge_type", "subject_name",
                    "num_games", "subject_points", "object_points", "career_games",
                    "career_points", ratio("career_games", "career_points").alias("games_per_point"),
                    ratio("career_points", "career_games").alias("points_per_game"))


def player_team_membership_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-to-team edges with the games and seasons played for the team."""
    d = game_details_dedup(spark, data_dir).select("game_id", "team_id", "player_id")
    g = inputs.games(spark, data_dir).select("game_id", "season")
    played = enrich(d, g, ["game_id"], "inner", strategy="broadcast")
    return edges_membership(played, "player_id", "player", "team_id", "team", "plays_on", {
        "num_games": F.count_distinct("game_id"),
        "num_seasons": F.count_distinct("season").cast("int"),
        "first_season": F.min("season"), "last_season": F.max("season")}) \
        .select("subject_identifier", "object_identifier", "edge_type", "num_games",
                "num_seasons", "first_season", "last_season")


def bucketed_game_totals(details: DataFrame, games: DataFrame) -> DataFrame:
    """Per game in both tables: detail rows and points per side.

    Joins on game_id and aggregates on game_id, so when both inputs are
    bucketed on game_id (same power-of-two count) neither side is shuffled.
    """
    g = games.select("game_id", "game_date_est", "season", "home_team_id", "visitor_team_id")
    # A sort-merge join over matching buckets reads both sides in place; a
    # broadcast would copy one whole table to every task instead.
    j = details.select("game_id", "team_id", "pts").join(g.hint("merge"), "game_id", "inner")
    agg = j.groupBy("game_id", "game_date_est", "season").agg(
        F.count("*").alias("players"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("pts"))),
                   F.lit(0)).cast("bigint").alias("home_pts"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("visitor_team_id"), F.col("pts"))),
                   F.lit(0)).cast("bigint").alias("visitor_pts"))
    return agg


def bucketed_game_join(spark: SparkSession, data_dir: str, buckets: int | None = None,
                       location: str | None = None) -> DataFrame:
    """Store deduplicated box scores and games bucketed and sorted on game_id,
    then total points per side with a join that shuffles neither table.

    Tables go to ``location`` (a fresh folder under the checkpoint root when
    not given) and are registered in the session catalog.  ``buckets`` is by
    default the session's number of shuffle partitions, raised to a power of two.
    """
    from dimforge.session import fresh_folder
    from dimforge.sources.writers import write_bucketed

    if buckets is None:
        buckets = 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    root = location or fresh_folder(spark, "bucketed-games")
    suffix = root.rstrip("/").rsplit("-", 1)[-1].replace("/", "_")
    details_table = f"game_details_bucketed_{suffix}"
    games_table = f"games_bucketed_{suffix}"
    write_bucketed(game_details_dedup(spark, data_dir), details_table, buckets, ["game_id"],
                   f"{root}/game_details")
    write_bucketed(inputs.games(spark, data_dir), games_table, buckets, ["game_id"],
                   f"{root}/games")
    return bucketed_game_totals(spark.table(details_table), spark.table(games_table))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's table of teams: games, wins, losses, points, longest winning
    streak and place by share of wins.  Postponed games don't count."""
    played = inputs.games(spark, data_dir).where("home_team_wins is not null and home_team_id != visitor_team_id")

    def side(team: str, own: str, other: str, home: bool) -> Column:
        won = (F.col("home_team_wins") == 1) if home else (F.col("home_team_wins") != 1)
        return F.struct(F.col(team).alias("team_id"), won.cast("int").alias("won"), F.lit(home).alias("home"),
                        F.coalesce(own, F.lit(0)).alias("points"), F.coalesce(other, F.lit(0)).alias("against"))

    rows = played.select("season", "game_date_est", "game_id", F.inline(F.array(
        side("home_team_id", "pts_home", "pts_away", True), side("visitor_team_id", "pts_away", "pts_home", False))))
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date_est", "game_id")
    rows = rows.withColumn("__lost", F.sum(1 - F.col("won")).over(so_far))
    streaks = rows.groupBy("season", "team_id", "__lost").agg(
        F.count("*").alias("games"), F.sum("won").alias("wins"), F.sum(F.when(F.col("home"), F.col("won"))).alias("home"),
        F.sum("points").alias("points"), F.sum("against").alias("against"))
    table = streaks.groupBy("season", "team_id").agg(
        F.sum("games").alias("games_played"), F.sum("wins").alias("wins"), F.coalesce(F.sum("home"), F.lit(0)).alias("home_wins"),
        F.sum("points").alias("points_for"), F.sum("against").alias("points_against"),
        F.max("wins").alias("longest_win_streak"))
    share = F.col("wins") / F.col("games_played")
    place = F.rank().over(Window.partitionBy("season").orderBy(share.desc()))
    return table.select("season", "team_id", "games_played", "wins", (F.col("games_played") - F.col("wins")).alias("losses"),
                        "home_wins", "points_for", "points_against", share.alias("win_share"), "longest_win_streak",
                        place.alias("place"))
