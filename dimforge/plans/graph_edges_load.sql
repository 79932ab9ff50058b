-- Edge table: player-in-game and player-pair edges.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST,
             team_id, start_position NULLS LAST, team_abbreviation, team_city) AS rn
    FROM game_details) WHERE rn = 1),
plays_in AS (
  SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
         CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
         CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
  FROM kept),
pair_agg AS (
  SELECT a.player_id AS s, b.player_id AS o,
         CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
         COUNT(*) AS num_games, SUM(a.pts) AS subject_points, SUM(b.pts) AS object_points
  FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
  GROUP BY 1, 2, 3),
pairs AS (
  SELECT CAST(s AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
         CAST(o AS VARCHAR) AS object_identifier, 'player' AS object_type, edge_type,
         CAST(json_object('num_games', num_games, 'subject_points', subject_points,
                'object_points', object_points) AS VARCHAR) AS properties
  FROM pair_agg),
edges AS (SELECT * FROM plays_in UNION ALL SELECT * FROM pairs)
SELECT * FROM edges
