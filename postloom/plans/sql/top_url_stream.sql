SELECT token AS url, count(*) AS n FROM feed_tokens WHERE contains(token, 'http')
GROUP BY url ORDER BY n DESC, url LIMIT 1
