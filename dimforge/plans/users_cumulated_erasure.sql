-- Every daily snapshot of users, without those whose latest hits include a profile page.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, leaving AS (
  SELECT user_id FROM (SELECT user_id, url, rank() OVER (PARTITION BY user_id ORDER BY ts DESC) AS place
                       FROM hits WHERE user_id IS NOT NULL)
  WHERE place = 1 AND starts_with(url, '/profile/')),
days AS (
  SELECT DISTINCT user_id, d FROM hits
  WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    AND user_id NOT IN (SELECT user_id FROM leaving)),
snapshots AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT CAST(user_id AS VARCHAR) AS user_id, date, list(d ORDER BY d DESC) AS dates_active
FROM snapshots JOIN days ON d <= date
GROUP BY user_id, date
