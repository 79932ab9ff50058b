-- Active days in the last 30 days per user, newest first.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, days AS (SELECT DISTINCT user_id, d FROM hits
              WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
users AS (SELECT DISTINCT user_id FROM days)
SELECT CAST(u.user_id AS VARCHAR) AS user_id, DATE '2023-01-31' AS date,
       coalesce((SELECT list(d ORDER BY d DESC) FROM days x WHERE x.user_id = u.user_id
                   AND DATE '2023-01-31' - x.d < 30), []) AS active_dates
FROM users u
