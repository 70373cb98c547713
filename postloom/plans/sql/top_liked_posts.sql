SELECT post_id, max(like_count) AS like_count
FROM posts
WHERE post_id IS NOT NULL AND like_count IS NOT NULL
GROUP BY post_id
ORDER BY 2 DESC, post_id
LIMIT 20
