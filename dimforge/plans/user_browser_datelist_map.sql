-- Per user: browser -> active days (oldest first) at 2023-01-31.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, ud AS (
  SELECT DISTINCT h.user_id, dv.browser_type, h.d FROM hits h JOIN devices dv ON dv.device_id = h.device_id
  WHERE h.user_id IS NOT NULL AND h.d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')
, per AS (SELECT user_id, browser_type, list(d ORDER BY d) AS days FROM ud GROUP BY 1, 2)
SELECT user_id, DATE '2023-01-31' AS curr_date, map_from_entries(list((browser_type, days))) AS browser_dates
FROM per GROUP BY user_id
