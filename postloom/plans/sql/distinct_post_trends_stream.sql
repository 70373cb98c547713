SELECT token AS hashtag, count(DISTINCT post_id) AS n_posts
FROM feed_tokens
WHERE starts_with(token, '#') AND post_id IS NOT NULL
GROUP BY hashtag
ORDER BY n_posts DESC, hashtag
LIMIT 20
