-- Current, previous and original college per player, with change counts.
WITH ps AS (SELECT DISTINCT player_name, season, college FROM player_seasons),
marked AS (
  SELECT *, lag(college) OVER w AS before, row_number() OVER w AS rn
  FROM ps WINDOW w AS (PARTITION BY player_name ORDER BY season)
), changes AS (
  SELECT *, rn > 1 AND before IS DISTINCT FROM college AS is_change FROM marked
)
SELECT player_name,
       arg_max_null(college, season) AS current_college,
       (SELECT c2.before FROM changes c2 WHERE c2.player_name = c.player_name AND c2.is_change
        ORDER BY c2.season DESC LIMIT 1) AS previous_college,
       arg_min_null(college, season) AS original_college,
       CAST(COUNT(*) FILTER (WHERE is_change) AS INTEGER) AS changes,
       MAX(season) FILTER (WHERE is_change) AS changed_in
FROM changes c GROUP BY player_name
