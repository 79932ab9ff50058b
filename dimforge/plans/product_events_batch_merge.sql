-- Per product and type over all reports: first/last time, reports, first time per location.
WITH loc AS (SELECT product_id, event_type, event_location, MIN(event_timestamp_epoch) AS t
             FROM product_events WHERE event_location IS NOT NULL GROUP BY 1, 2, 3),
maps AS (SELECT product_id, event_type, map_from_entries(list((event_location, t))) AS locations
         FROM loc GROUP BY 1, 2)
SELECT e.product_id, e.event_type, MIN(event_timestamp_epoch) AS first_event_epoch,
       MAX(event_timestamp_epoch) AS last_event_epoch, COUNT(*) AS num_hits,
       coalesce(ANY_VALUE(m.locations), MAP {}) AS locations
FROM product_events e LEFT JOIN maps m USING (product_id, event_type)
GROUP BY e.product_id, e.event_type
