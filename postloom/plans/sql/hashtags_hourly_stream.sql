SELECT date_trunc('hour', created_at) AS window_start, hashtag AS term, count(*) AS n
FROM tag_uses
WHERE received_at < date_trunc('hour', created_at) + INTERVAL 70 MINUTE
  AND date_trunc('hour', created_at) + INTERVAL 70 MINUTE <= (SELECT max(received_at) FROM deliveries)
GROUP BY ALL
