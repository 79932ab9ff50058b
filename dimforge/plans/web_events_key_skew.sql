-- Rows per user with exact quartiles and an outlier flag.
WITH counts AS (SELECT user_id, COUNT(*) AS rows FROM web_events
                WHERE user_id IS NOT NULL GROUP BY user_id),
q AS (SELECT quantile_cont(rows, 0.25) AS q1, quantile_cont(rows, 0.75) AS q3 FROM counts)
SELECT user_id, rows, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
       q3 + 1.5 * (q3 - q1) AS threshold, rows > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM counts, q
