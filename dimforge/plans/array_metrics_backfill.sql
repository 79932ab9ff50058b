-- Monthly per-user hit arrays for every month up to 2023-01-31.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, daily AS (SELECT user_id, d, COUNT(*) AS n FROM hits
            WHERE user_id IS NOT NULL AND d <= DATE '2023-01-31'  GROUP BY 1, 2),
periods AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start FROM daily),
slots AS (
  SELECT p.user_id, p.month_start, CAST(s AS INTEGER) AS off
  FROM periods p, generate_series(0, date_diff('day', p.month_start, least(last_day(p.month_start), DATE '2023-01-31'))) AS t(s)),
arrays AS (
  SELECT sl.user_id, sl.month_start, 'site_hits' AS metric_name,
         list(CAST(coalesce(dl.n, 0) AS FLOAT) ORDER BY sl.off) AS metric_array
  FROM slots sl LEFT JOIN daily dl ON dl.user_id = sl.user_id AND dl.d = sl.month_start + sl.off
  GROUP BY sl.user_id, sl.month_start)
SELECT * FROM arrays
