-- Daily, weekly and monthly active flags per user and browser at 2023-01-31.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), ud AS (
  SELECT DISTINCT p.user_id, dv.browser_type, CAST(p.ts AS DATE) AS d
  FROM parsed p JOIN devices dv ON dv.device_id = p.device_id
  WHERE p.ts IS NOT NULL AND p.user_id IS NOT NULL
    AND CAST(p.ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), masks AS (
  SELECT user_id, browser_type,
         CAST(SUM(CASE WHEN DATE '2023-01-31' - d BETWEEN 0 AND 29
                       THEN CAST(1 AS BIGINT) << (31 - (DATE '2023-01-31' - d)) ELSE 0 END) AS BIGINT) AS m
  FROM ud GROUP BY 1, 2)
SELECT user_id, browser_type, DATE '2023-01-31' AS curr_date, m AS datelist_int,
       CAST(bit_count(m) AS INTEGER) AS active_days,
       (m & 2147483648) <> 0 AS is_daily_active,
       (m & 4261412864) <> 0 AS is_weekly_active,
       m <> 0 AS is_monthly_active
FROM masks
