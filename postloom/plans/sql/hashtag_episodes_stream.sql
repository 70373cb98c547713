SELECT hashtag, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY hashtag ORDER BY received_at) AS episode
    FROM (
        SELECT hashtag, received_at,
               received_at > lag(received_at) OVER (PARTITION BY hashtag ORDER BY received_at)
                             + INTERVAL 30 MINUTE AS starts
        FROM tag_uses
    )
)
GROUP BY hashtag, episode
HAVING count(*) >= 5
