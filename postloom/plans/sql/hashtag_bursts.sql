WITH hourly AS (
    SELECT date_trunc('hour', created_at) AS window_start, hashtag, count(*) AS n
    FROM tag_uses WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT now.window_start, now.hashtag, now.n, coalesce(sum(past.n), 0)::BIGINT AS previous_n
FROM hourly now
LEFT JOIN hourly past
  ON past.hashtag = now.hashtag
 AND past.window_start >= now.window_start - INTERVAL 24 HOUR AND past.window_start < now.window_start
WHERE now.n >= 5
GROUP BY ALL
HAVING 4 * now.n > previous_n
