-- Pair edges over all games, with their totals as columns.
WITH kept AS (
  SELECT game_id, player_id, team_id, pts FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id
                             ORDER BY pts DESC NULLS LAST, team_id, start_position NULLS LAST) = 1)
SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, CAST(b.player_id AS VARCHAR) AS object_identifier,
       if(a.team_id = b.team_id, 'shares_team', 'plays_against') AS edge_type, count(*) AS num_games,
       CAST(sum(a.pts) AS BIGINT) AS subject_points, CAST(sum(b.pts) AS BIGINT) AS object_points
FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY ALL
