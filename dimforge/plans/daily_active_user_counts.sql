-- Known, daily, weekly and monthly active users for each day of January 2023.
WITH parsed AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), days AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS d
  FROM parsed
  WHERE ts IS NOT NULL AND user_id IS NOT NULL
    AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), cal AS (
  SELECT CAST(g AS DATE) AS event_date
  FROM generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) t(g)
)
SELECT c.event_date,
       COUNT(DISTINCT d.user_id) AS total_users,
       COUNT(DISTINCT CASE WHEN d.d = c.event_date THEN d.user_id END) AS daily_active,
       COUNT(DISTINCT CASE WHEN c.event_date - d.d < 7 THEN d.user_id END) AS weekly_active,
       COUNT(DISTINCT CASE WHEN c.event_date - d.d < 30 THEN d.user_id END) AS monthly_active
FROM cal c JOIN days d ON d.d <= c.event_date
GROUP BY c.event_date
