-- Attributes of each player's first recorded season.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY season) AS rn FROM player_seasons)
SELECT player_name, season AS first_season, height, weight, college, country,
       draft_year, draft_round, draft_number
FROM ranked WHERE rn = 1
