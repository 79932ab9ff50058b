-- Anonymous hits beside the latest earlier hit of a known user on the same device.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, known AS (
  SELECT device_id, ts, min(user_id) AS user_id FROM hits WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL)
SELECT a.url, a.host, a.device_id, a.ts AS event_ts, k.user_id AS matched_user_id, k.ts AS matched_ts
FROM (SELECT * FROM hits WHERE user_id IS NULL) a ASOF LEFT JOIN known k ON a.device_id = k.device_id AND a.ts >= k.ts
