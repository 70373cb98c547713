SELECT hashtag, author_id, min(created_at) AS adopted_at
FROM tag_uses
WHERE author_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
