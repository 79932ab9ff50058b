-- Runs of a user's hits with at most 30 minutes from one to the next.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), hits AS (SELECT *, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL)
, once AS (
  SELECT DISTINCT url, referrer, user_id, device_id, host, ts FROM hits WHERE user_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM once
  WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits, count(DISTINCT url) AS distinct_urls,
       first(url ORDER BY ts, url) AS landing_url, first(referrer ORDER BY ts, url, referrer NULLS LAST) AS referrer,
       last(url ORDER BY ts, url) AS exit_url
FROM numbered
GROUP BY user_id, session
