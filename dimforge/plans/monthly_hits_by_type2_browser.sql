-- Monthly hits by day, summed per browser that users had at the start of the month.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, daily AS (
  SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start, d, count(*) AS n
  FROM hits WHERE user_id IS NOT NULL AND d <= DATE '2023-01-31' GROUP BY ALL),
users AS (
  SELECT user_id, month_start,
         (SELECT arg_max(browser_type, start_date) FROM user_browsers b
          WHERE b.user_id = m.user_id AND b.start_date <= m.month_start
            AND (b.end_date IS NULL OR b.end_date >= m.month_start)) AS browser_type
  FROM (SELECT DISTINCT user_id, month_start FROM daily) m),
groups AS (SELECT month_start, browser_type, count(*) AS users FROM users GROUP BY ALL),
slots AS (
  SELECT *, CAST(unnest(generate_series(month_start, least(last_day(month_start), DATE '2023-01-31'), INTERVAL 1 DAY)) AS DATE) AS d
  FROM groups),
totals AS (
  SELECT month_start, browser_type, d, sum(n) AS n FROM daily JOIN users USING (user_id, month_start) GROUP BY ALL)
SELECT s.month_start, s.browser_type, s.users, list(CAST(coalesce(t.n, 0) AS BIGINT) ORDER BY s.d) AS hit_array
FROM slots s LEFT JOIN totals t ON t.month_start = s.month_start AND t.d = s.d
                               AND t.browser_type IS NOT DISTINCT FROM s.browser_type
GROUP BY ALL
