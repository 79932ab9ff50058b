-- Hits, mean url length and distinct hosts per identified user.
SELECT user_id, COUNT(*) AS hits, AVG(length(url)) AS avg_url_length,
       COUNT(DISTINCT host) AS hosts
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id
