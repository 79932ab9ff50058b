-- Per product, type and UTC hour: first/last time, reports, first time per location.
WITH e AS (SELECT *, event_timestamp_epoch - event_timestamp_epoch % 3600000 AS hour_ms FROM product_events),
loc AS (SELECT product_id, event_type, hour_ms, event_location, MIN(event_timestamp_epoch) AS t
        FROM e WHERE event_location IS NOT NULL GROUP BY 1, 2, 3, 4),
maps AS (SELECT product_id, event_type, hour_ms, map_from_entries(list((event_location, t))) AS locations
         FROM loc GROUP BY 1, 2, 3)
SELECT e.product_id, e.event_type, make_timestamp(e.hour_ms * 1000) AS window_start,
       MIN(event_timestamp_epoch) AS first_event_epoch, MAX(event_timestamp_epoch) AS last_event_epoch,
       COUNT(*) AS num_hits, coalesce(ANY_VALUE(m.locations), MAP {}) AS locations
FROM e LEFT JOIN maps m USING (product_id, event_type, hour_ms)
GROUP BY e.product_id, e.event_type, e.hour_ms
