WITH mentioned AS (
    SELECT lower(regexp_extract(token, '^@([A-Za-z0-9_]*)', 1)) AS name,
           date_trunc('minute', received_at) AS window_start,
           count(DISTINCT row_id) AS n_mentions
    FROM tokens
    WHERE window_start < (SELECT date_trunc('minute', max(received_at)) FROM deliveries)
    GROUP BY ALL
)
SELECT user_id, window_start, n_mentions, count(*) AS n_posts,
       min(date_diff('minute', received_at, window_start)) AS minutes_since_post
FROM mentioned
JOIN (SELECT name, arg_min(user_id, standing) AS user_id FROM standings GROUP BY name) USING (name)
JOIN deliveries ON author_id = user_id AND received_at < window_start AND received_at >= window_start - INTERVAL 1 HOUR
GROUP BY ALL
