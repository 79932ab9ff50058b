SELECT host, split_part(url, '?', 1) AS page, count(*) AS hits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT url) AS distinct_urls, avg(length(url)) AS avg_url_length,
       count(referrer) / count(*) AS referred_share
FROM web_events
GROUP BY ALL
