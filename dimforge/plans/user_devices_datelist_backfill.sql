-- Every daily per-user, per-browser snapshot of January 2023.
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
, firsts AS (SELECT user_id, browser_type, MIN(d) AS f FROM ud GROUP BY 1, 2),
cal AS (SELECT f.user_id, f.browser_type, CAST(g AS DATE) AS curr_date
        FROM firsts f, generate_series(f.f, DATE '2023-01-31', INTERVAL 1 DAY) AS t(g))
SELECT c.user_id, c.browser_type, c.curr_date, list(ud.d ORDER BY ud.d DESC) AS device_activity_datelist
FROM cal c JOIN ud ON ud.user_id = c.user_id AND ud.browser_type = c.browser_type AND ud.d <= c.curr_date
GROUP BY 1, 2, 3
