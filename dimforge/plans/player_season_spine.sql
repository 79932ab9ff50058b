-- Every player and season from the first season through 2022.
WITH ps AS (SELECT DISTINCT player_name, season FROM player_seasons),
firsts AS (SELECT player_name, MIN(season) AS f FROM ps GROUP BY player_name)
SELECT f.player_name, CAST(s AS INTEGER) AS season,
       EXISTS (SELECT 1 FROM ps WHERE ps.player_name = f.player_name AND ps.season = s) AS played
FROM firsts f, generate_series(f.f, 2022) AS t(s)
