SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS rank
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, hashtag, count(*) AS n
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM tag_uses)
    GROUP BY ALL
)
QUALIFY rank <= 20
