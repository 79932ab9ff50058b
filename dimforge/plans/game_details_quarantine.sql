-- Box-score rows left out of the fact table, with the reason.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
      start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
      oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
  FROM game_details)
SELECT * EXCLUDE (rn), 'repeated key' AS reason FROM ranked WHERE rn > 1
UNION ALL
SELECT * EXCLUDE (rn), 'unknown game' AS reason FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = r.game_id)
