-- Points of every day of a year by the class that each player had on January 1.
WITH classes AS (
  SELECT DISTINCT player_name, season,
         CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
              ELSE 'bad' END AS scoring_class
  FROM player_seasons WHERE season <= 2022
), facts AS (
  SELECT d.game_id, team_id, player_id, g.season, g.game_date_est, pts
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
          game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
          start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
          oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
        FROM game_details) d
  JOIN (SELECT DISTINCT game_id, season, game_date_est FROM games) g USING (game_id)
  WHERE rn = 1
), names AS (SELECT DISTINCT player_id, player_name FROM player_ids), years AS (
  SELECT DISTINCT player_id, date_trunc('year', game_date_est)::DATE AS year_start FROM facts
), classed AS (
  SELECT y.player_id, y.year_start, c.scoring_class
  FROM (SELECT years.*, player_name, year(year_start) - 1 AS before
        FROM years LEFT JOIN names USING (player_id)) y
  ASOF LEFT JOIN classes c ON y.player_name = c.player_name AND y.before >= c.season
), sizes AS (
  SELECT year_start, scoring_class, COUNT(*) AS players FROM classed GROUP BY ALL
), points AS (
  SELECT c.year_start, c.scoring_class, f.game_date_est AS day, SUM(f.pts) AS pts
  FROM facts f JOIN classed c
    ON f.player_id = c.player_id AND date_trunc('year', f.game_date_est) = c.year_start
  GROUP BY ALL
), slots AS (
  SELECT year_start, scoring_class, players,
         UNNEST(generate_series(year_start, year_start + INTERVAL 1 YEAR - INTERVAL 1 DAY,
                                INTERVAL 1 DAY))::DATE AS day
  FROM sizes)
SELECT s.year_start, s.scoring_class, s.players,
       list(CAST(coalesce(p.pts, 0) AS BIGINT) ORDER BY s.day) AS points_array
FROM slots s LEFT JOIN points p
  ON s.year_start = p.year_start AND s.day = p.day
 AND s.scoring_class IS NOT DISTINCT FROM p.scoring_class
GROUP BY s.year_start, s.scoring_class, s.players
