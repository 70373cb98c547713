SELECT date_trunc('hour', created_at) AS window_start, hashtag AS term, count(*) AS n
FROM tag_uses
WHERE created_at IS NOT NULL
GROUP BY ALL
