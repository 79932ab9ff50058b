-- Per product, type and UTC day: first/last time, reports, hours, first time per location.
WITH e AS (SELECT *, CAST(make_timestamp(event_timestamp_epoch * 1000) AS DATE) AS event_date,
                  event_timestamp_epoch // 3600000 AS hour_no FROM product_events),
loc AS (SELECT product_id, event_type, event_date, event_location, MIN(event_timestamp_epoch) AS t
        FROM e WHERE event_location IS NOT NULL GROUP BY 1, 2, 3, 4),
maps AS (SELECT product_id, event_type, event_date, map_from_entries(list((event_location, t))) AS locations
         FROM loc GROUP BY 1, 2, 3)
SELECT e.product_id, e.event_type, e.event_date, MIN(event_timestamp_epoch) AS first_event_epoch,
       MAX(event_timestamp_epoch) AS last_event_epoch, COUNT(*) AS num_hits,
       CAST(COUNT(DISTINCT hour_no) AS INTEGER) AS num_hours,
       coalesce(ANY_VALUE(m.locations), MAP {}) AS locations
FROM e LEFT JOIN maps m USING (product_id, event_type, event_date)
GROUP BY e.product_id, e.event_type, e.event_date
