-- January 2023 per-host arrays of daily hits and daily distinct visitors.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, daily AS (SELECT host, d, COUNT(*) AS n, COUNT(DISTINCT user_id) AS u FROM hits
            WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY 1, 2),
slots AS (SELECT DISTINCT host, CAST(s AS INTEGER) AS off FROM daily, generate_series(0, 30) AS t(s))
SELECT sl.host, DATE '2023-01-01' AS month,
       list(CAST(coalesce(dl.n, 0) AS INTEGER) ORDER BY sl.off) AS hit_array,
       list(CAST(coalesce(dl.u, 0) AS INTEGER) ORDER BY sl.off) AS unique_visitors
FROM slots sl LEFT JOIN daily dl ON dl.host = sl.host AND dl.d = DATE '2023-01-01' + sl.off
GROUP BY sl.host
