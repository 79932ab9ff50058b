-- Per-host date lists at 2023-01-31, oldest first.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, hd AS (SELECT DISTINCT host, d FROM hits WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')
SELECT host, DATE '2023-01-31' AS curr_date, list(d ORDER BY d) AS host_activity_datelist FROM hd GROUP BY host
