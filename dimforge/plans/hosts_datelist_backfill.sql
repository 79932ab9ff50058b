-- Every daily per-host snapshot of January 2023.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, hd AS (SELECT DISTINCT host, d FROM hits WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')
, firsts AS (SELECT host, MIN(d) AS f FROM hd GROUP BY host),
cal AS (SELECT f.host, CAST(g AS DATE) AS curr_date
        FROM firsts f, generate_series(f.f, DATE '2023-01-31', INTERVAL 1 DAY) AS t(g))
SELECT c.host, c.curr_date, list(hd.d ORDER BY hd.d) AS host_activity_datelist
FROM cal c JOIN hd ON hd.host = c.host AND hd.d <= c.curr_date GROUP BY 1, 2
