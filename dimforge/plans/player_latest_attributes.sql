-- Attributes of each player's latest season up to 2022.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY season DESC) AS rn
  FROM player_seasons WHERE season <= 2022)
SELECT player_name, season AS last_season, height, weight, college, country,
       draft_year, draft_round, draft_number
FROM ranked WHERE rn = 1
