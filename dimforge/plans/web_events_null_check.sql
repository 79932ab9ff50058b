-- NULL counts per column of the raw hit log.
SELECT 'url' AS column_name, COUNT(*) FILTER (WHERE url IS NULL) AS nulls, COUNT(*) AS rows FROM web_events
UNION ALL SELECT 'referrer', COUNT(*) FILTER (WHERE referrer IS NULL), COUNT(*) FROM web_events
UNION ALL SELECT 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL), COUNT(*) FROM web_events
UNION ALL SELECT 'device_id', COUNT(*) FILTER (WHERE device_id IS NULL), COUNT(*) FROM web_events
UNION ALL SELECT 'host', COUNT(*) FILTER (WHERE host IS NULL), COUNT(*) FROM web_events
UNION ALL SELECT 'event_time', COUNT(*) FILTER (WHERE event_time IS NULL), COUNT(*) FROM web_events
