-- Hits per host and day with the running total.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
SELECT host, d AS event_date, COUNT(*) AS daily_hits,
       CAST(SUM(COUNT(*)) OVER (PARTITION BY host ORDER BY d) AS BIGINT) AS cumulative_hits
FROM hits GROUP BY host, d
