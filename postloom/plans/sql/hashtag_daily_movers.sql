WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS rank
    FROM (SELECT created_at::DATE AS day, hashtag, count(*) AS n
          FROM tag_uses WHERE created_at IS NOT NULL GROUP BY ALL)
)
SELECT today.*, coalesce(yesterday.n, 0) AS previous_n, yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.hashtag = today.hashtag AND yesterday.day = today.day - 1
WHERE today.rank <= 20
