-- Hits left-joined to device rows with the UTC event time and day.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events)
SELECT p.url, p.referrer, d.browser_type AS browser_family, d.os_type AS os_family,
       d.device_type AS device_family, p.host, p.ts AS event_time, CAST(p.ts AS DATE) AS event_date
FROM parsed p LEFT JOIN devices d ON d.device_id = p.device_id
