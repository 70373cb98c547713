SELECT date_trunc('hour', created_at) AS window_start, word AS term, count(*) AS n
FROM hits
WHERE created_at IS NOT NULL
GROUP BY ALL
