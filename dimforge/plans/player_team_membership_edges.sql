-- Player-to-team edges with games and seasons.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
      start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
      oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
    FROM game_details) WHERE rn = 1)
SELECT CAST(dd.player_id AS VARCHAR) AS subject_identifier, CAST(dd.team_id AS VARCHAR) AS object_identifier,
       'plays_on' AS edge_type, COUNT(DISTINCT dd.game_id) AS num_games,
       CAST(COUNT(DISTINCT g.season) AS INTEGER) AS num_seasons, MIN(g.season) AS first_season, MAX(g.season) AS last_season
FROM dd JOIN (SELECT DISTINCT game_id, season FROM games) g ON dd.game_id = g.game_id
GROUP BY dd.player_id, dd.team_id
