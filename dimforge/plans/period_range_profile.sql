-- First, last and distinct periods and rows of each periodic source.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events)
SELECT 'player_seasons' AS source, CAST(MIN(season) AS VARCHAR) AS min_period, CAST(MAX(season) AS VARCHAR) AS max_period,
       COUNT(DISTINCT season) AS distinct_periods, COUNT(*) AS rows FROM player_seasons
UNION ALL
SELECT 'actor_films', CAST(MIN(year) AS VARCHAR), CAST(MAX(year) AS VARCHAR), COUNT(DISTINCT year), COUNT(*) FROM actor_films
UNION ALL
SELECT 'games', CAST(MIN(season) AS VARCHAR), CAST(MAX(season) AS VARCHAR), COUNT(DISTINCT season), COUNT(*) FROM games
UNION ALL
SELECT 'web_events', CAST(MIN(CAST(ts AS DATE)) AS VARCHAR), CAST(MAX(CAST(ts AS DATE)) AS VARCHAR),
       COUNT(DISTINCT CAST(ts AS DATE)), COUNT(*) FROM parsed
