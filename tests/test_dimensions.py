"""Cumulative and slowly changing dimensions: folds, laws and edge cases."""

from pyspark.sql import functions as F

from dimforge.operators.cumulative import cumulate_step
from dimforge.operators.scd import Scd2Names, scd2_backfill, scd2_incremental
from dimforge.plans import actors, players


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_players_step_fold_equals_backfill(spark, small_dir):
    """Folding the season step from an empty snapshot equals the backfill."""
    state = players.empty_players(spark)
    for season in range(1996, 2001):
        state = players.players_cumulate_step(spark, small_dir, season, prev=state).checkpoint()
    back = players.players_cumulate_backfill(spark, small_dir, 1996, 2000) \
        .where(F.col("current_season") == 2000)
    assert _rows(state) == _rows(back)


def test_actors_step_fold_equals_backfill(spark, small_dir):
    state = actors.empty_actors(spark)
    for year in range(1970, 1976):
        state = actors.actors_cumulate_step(spark, small_dir, year, prev=state).checkpoint()
    back = actors.actors_full_years_load(spark, small_dir, 1970, 1975) \
        .where(F.col("current_year") == 1975)
    assert _rows(state) == _rows(back)


def test_players_scd_incremental_equals_scratch(spark, mid_dir):
    inc = players.players_scd_incremental(spark, mid_dir, 2022)
    scratch = players.players_scd_backfill(spark, mid_dir, 2022)
    assert _rows(inc) == _rows(scratch.select(*inc.columns))


def test_scd_intervals_cover_without_overlap(spark, mid_dir):
    scd = players.players_scd_backfill(spark, mid_dir, 2021).collect()
    by_player = {}
    for r in scd:
        by_player.setdefault(r.player_name, []).append((r.start_season, r.end_season))
    for spans in by_player.values():
        spans.sort()
        assert all(a[1] + 1 == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] == 2021


def test_scd2_on_made_up_rows(spark):
    """A, B, A gives three rows; a NULL class is a value; a gap ends a streak;
    a new entity and an absent one are handled by the incremental step."""
    names = Scd2Names("start", "end", "as_of")
    snaps = spark.createDataFrame(
        [("p", 1, "a"), ("p", 2, "b"), ("p", 3, "a"), ("q", 1, None), ("q", 2, None),
         ("r", 1, "a"), ("r", 3, "a")],
        "k string, period int, cls string")
    scd = scd2_backfill(snaps, ["k"], ["cls"], "period", 3, names=names)
    got = _rows(scd)
    assert got == sorted([("p", "a", 1, 1, 3), ("p", "a", 3, 3, 3), ("p", "b", 2, 2, 3),
                          ("q", None, 1, 2, 3), ("r", "a", 1, 1, 3), ("r", "a", 3, 3, 3)], key=repr)
    new = spark.createDataFrame([("p", "a"), ("q", "c"), ("s", "b")], "k string, cls string")
    nxt = scd2_incremental(scd, new, ["k"], ["cls"], 4, names=names)
    assert _rows(nxt) == sorted([
        ("p", "a", 1, 1, 4), ("p", "a", 3, 4, 4), ("p", "b", 2, 2, 4),
        ("q", None, 1, 2, 4), ("q", "c", 4, 4, 4),
        ("r", "a", 1, 1, 4), ("r", "a", 3, 3, 4), ("s", "b", 4, 4, 4)], key=repr)


def test_cumulate_step_on_made_up_rows(spark):
    """Absent entities carry forward; NULL attributes never overwrite."""
    spec = players.PLAYERS
    prev = players.empty_players(spark)
    rows = spark.createDataFrame(
        [("x", 2000, "6-1", None, "USA", "1999", "1", "3", 10, 21.0, 1.0, 1.0),
         ("x", 2001, None, "Nowhere", None, "1999", "1", "3", 10, None, 1.0, 1.0)],
        "player_name string, season int, height string, college string, country string, "
        "draft_year string, draft_round string, draft_number string, gp int, pts float, "
        "reb float, ast float")
    per = players.player_periods(rows)
    s2000 = cumulate_step(prev, per, spec, 2000)
    s2001 = cumulate_step(s2000, per, spec, 2001)
    s2002 = cumulate_step(s2001, per, spec, 2002).collect()[0]
    assert s2002.height == "6-1" and s2002.college == "Nowhere" and s2002.country == "USA"
    assert s2002.scoring_class == "bad"  # NULL points in the latest season played
    assert s2002.years_since_last_season == 1 and s2002.is_active is False
    assert [e.season for e in s2002.season_stats] == [2000, 2001]


def test_quality_class_uses_decimal_average(spark):
    """Ratings 7.9 and 8.1 average to exactly 8.0, which is not above 8."""
    films = spark.createDataFrame(
        [("A", "nm1", "f1", 2000, 5, 7.9, "tt1"), ("A", "nm1", "f2", 2000, 5, 8.1, "tt2")],
        "actor string, actorid string, film string, year int, votes int, rating float, "
        "filmid string")
    per = actors.actor_periods(films).collect()[0]
    assert per["__class"] == "good"
