-- Users by first active day, and how many came back each number of days later.
WITH parsed AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN CAST(try_cast(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) AS DATE) END AS d
  FROM web_events
), days AS (
  SELECT DISTINCT user_id, d FROM parsed
  WHERE user_id IS NOT NULL AND d <= DATE '2023-01-31'
), firsts AS (SELECT user_id, MIN(d) AS cohort_date FROM days GROUP BY user_id),
cohorts AS (SELECT cohort_date, COUNT(*) AS cohort_users FROM firsts GROUP BY cohort_date),
spine AS (
  SELECT cohort_date, cohort_users,
         UNNEST(range(0, date_diff('day', cohort_date, DATE '2023-01-31') + 1)) AS days_since
  FROM cohorts)
SELECT s.cohort_date, s.days_since, s.cohort_users, COUNT(d.user_id) AS active_users,
       COUNT(d.user_id) / s.cohort_users AS retention
FROM spine s LEFT JOIN (firsts JOIN days d USING (user_id))
  ON firsts.cohort_date = s.cohort_date AND d.d = s.cohort_date + CAST(s.days_since AS INTEGER)
GROUP BY s.cohort_date, s.days_since, s.cohort_users
