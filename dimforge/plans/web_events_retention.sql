-- Typed hits of 2023-01-18..2023-01-31.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
SELECT url, referrer, user_id, device_id, host, ts AS event_ts, d AS event_date FROM hits
WHERE d BETWEEN DATE '2023-01-18' AND DATE '2023-01-31'
