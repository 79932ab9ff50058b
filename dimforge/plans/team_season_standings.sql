-- Season tables from counted games, each seen from both sides.
WITH played AS (
  SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL AND home_team_id != visitor_team_id),
sides AS (
  SELECT season, game_date_est, game_id, home_team_id AS team_id, home_team_wins = 1 AS won, true AS home,
         pts_home AS points, pts_away AS against FROM played
  UNION ALL
  SELECT season, game_date_est, game_id, visitor_team_id, home_team_wins != 1, false, pts_away, pts_home FROM played),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date_est, game_id)
          - row_number() OVER (PARTITION BY season, team_id, won ORDER BY game_date_est, game_id) AS run FROM sides),
runs AS (SELECT season, team_id, count(*) AS n FROM placed WHERE won GROUP BY season, team_id, run),
totals AS (
  SELECT season, team_id, count(*) AS games_played, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
         count(*) FILTER (won AND home) AS home_wins, CAST(coalesce(sum(points), 0) AS BIGINT) AS points_for,
         CAST(coalesce(sum(against), 0) AS BIGINT) AS points_against
  FROM sides GROUP BY ALL)
SELECT t.*, wins / games_played AS win_share,
       coalesce((SELECT max(n) FROM runs r WHERE r.season = t.season AND r.team_id = t.team_id), 0) AS longest_win_streak,
       (SELECT 1 + count(*) FROM totals o WHERE o.season = t.season AND o.wins / o.games_played > t.wins / t.games_played)
         AS place
FROM totals t
