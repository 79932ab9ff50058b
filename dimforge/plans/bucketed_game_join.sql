-- Per game in both tables: rows and points per side.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
      start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
      oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
    FROM game_details) WHERE rn = 1)
SELECT dd.game_id, g.game_date_est, g.season, COUNT(*) AS players,
       coalesce(SUM(CASE WHEN dd.team_id = g.home_team_id THEN dd.pts END), 0) AS home_pts,
       coalesce(SUM(CASE WHEN dd.team_id = g.visitor_team_id THEN dd.pts END), 0) AS visitor_pts
FROM dd JOIN (SELECT DISTINCT * FROM games) g ON dd.game_id = g.game_id
GROUP BY dd.game_id, g.game_date_est, g.season
