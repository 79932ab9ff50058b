-- One box-score row per (game, team, player): the first in full-row order.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
      start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
      oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
    FROM game_details) WHERE rn = 1)
SELECT * FROM dd
