SELECT post_id, author_id, text, created_at, max(like_count) OVER (PARTITION BY post_id) AS like_count, received_at
FROM (
    SELECT post_id, author_id, text, created_at, like_count, received_at FROM deliveries
    UNION ALL SELECT post_id, author_id, text, created_at, like_count, received_at FROM feed_posts
)
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY received_at DESC, text DESC NULLS LAST, author_id DESC NULLS LAST, created_at DESC NULLS LAST
) = 1
