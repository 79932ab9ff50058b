-- Per-host 32-bit activity masks as of 2023-01-31, leftmost bit = that day.
WITH parsed AS (
  SELECT host,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), days AS (
  SELECT DISTINCT host, CAST(ts AS DATE) AS d FROM parsed
  WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), masks AS (
  SELECT host,
         CAST(SUM(CASE WHEN DATE '2023-01-31' - d BETWEEN 0 AND 29
                       THEN CAST(1 AS BIGINT) << (31 - (DATE '2023-01-31' - d)) ELSE 0 END) AS BIGINT) AS m
  FROM days GROUP BY host
)
SELECT host, DATE '2023-01-31' AS curr_date, m AS datelist_int, lpad(bin(m), 32, '0') AS datelist_bits,
       CAST(bit_count(m) AS INTEGER) AS active_days,
       (m & 2147483648) <> 0 AS is_daily_active,
       (m & 4261412864) <> 0 AS is_weekly_active,
       m <> 0 AS is_monthly_active
FROM masks
