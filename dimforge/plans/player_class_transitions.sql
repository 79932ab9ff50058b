-- Seasons whose scoring class differs from the season before.
WITH ps AS (SELECT DISTINCT * FROM player_seasons),
firsts AS (SELECT player_name, MIN(season) AS f FROM ps GROUP BY player_name),
spine AS (SELECT player_name, CAST(s AS INTEGER) AS current_season
          FROM firsts, generate_series(f, 2022) AS t(s)),
joined AS (SELECT sp.current_season, ps.* FROM spine sp JOIN ps
           ON ps.player_name = sp.player_name AND ps.season <= sp.current_season),
snap AS (
  SELECT player_name, current_season,
         arg_max(height, season) FILTER (WHERE height IS NOT NULL) AS height,
         arg_max(college, season) FILTER (WHERE college IS NOT NULL) AS college,
         arg_max(country, season) FILTER (WHERE country IS NOT NULL) AS country,
         arg_max(draft_year, season) FILTER (WHERE draft_year IS NOT NULL) AS draft_year,
         arg_max(draft_round, season) FILTER (WHERE draft_round IS NOT NULL) AS draft_round,
         arg_max(draft_number, season) FILTER (WHERE draft_number IS NOT NULL) AS draft_number,
         list({'season': season, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast} ORDER BY season) AS season_stats,
         CASE WHEN list(pts ORDER BY season DESC)[1] > 20 THEN 'star'
              WHEN list(pts ORDER BY season DESC)[1] > 15 THEN 'good'
              WHEN list(pts ORDER BY season DESC)[1] > 10 THEN 'average'
              ELSE 'bad' END AS scoring_class,
         CAST(current_season - MAX(season) AS INTEGER) AS years_since_last_season,
         MAX(season) = current_season AS is_active
  FROM joined GROUP BY player_name, current_season)
, marked AS (SELECT *, lag(scoring_class) OVER (PARTITION BY player_name ORDER BY current_season) AS prev_class,
                  lag(current_season) OVER (PARTITION BY player_name ORDER BY current_season) AS prev_season FROM snap)
SELECT player_name, current_season AS season, prev_class AS previous_class, scoring_class AS current_class, is_active
FROM marked WHERE prev_season = current_season - 1 AND prev_class IS DISTINCT FROM scoring_class
