WITH readings AS (
    SELECT post_id, date_trunc('hour', make_timestamp(epoch_us(read_at))) AS hour, like_count
    FROM like_readings WHERE like_count IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, post_id) AS rank
FROM (
    SELECT window_start, post_id, max(like_count) AS like_count,
           max(like_count) - coalesce(max(like_count) FILTER (hour < window_start), 0) AS gain
    FROM (SELECT DISTINCT post_id, hour AS window_start FROM readings) JOIN readings USING (post_id)
    WHERE hour <= window_start
    GROUP BY window_start, post_id
)
WHERE gain > 0
QUALIFY rank <= 20
