-- Player-pair edges beside the subject's career totals.
WITH career AS (
  SELECT player_id, MAX(player_name) AS player_name, COUNT(*) AS games, SUM(pts) AS points
  FROM game_details GROUP BY player_id),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST,
             team_id, start_position NULLS LAST, team_abbreviation, team_city) AS rn
    FROM game_details) WHERE rn = 1),
pairs AS (
  SELECT a.player_id AS subject, b.player_id AS object,
         CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
         COUNT(*) AS num_games, SUM(a.pts) AS subject_points, SUM(b.pts) AS object_points
  FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
  GROUP BY 1, 2, 3)
SELECT CAST(subject AS VARCHAR) AS subject_identifier, CAST(object AS VARCHAR) AS object_identifier, edge_type,
       player_name AS subject_name, num_games,
       CAST(subject_points AS BIGINT) AS subject_points, CAST(object_points AS BIGINT) AS object_points,
       games AS career_games, CAST(points AS BIGINT) AS career_points,
       CASE WHEN points <> 0 THEN CAST(games AS DOUBLE) / points END AS games_per_point,
       CASE WHEN games <> 0 THEN CAST(points AS DOUBLE) / games END AS points_per_game
FROM pairs JOIN career ON player_id = subject
