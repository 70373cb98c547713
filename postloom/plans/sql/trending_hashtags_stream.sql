SELECT token AS hashtag, count(*) AS n
FROM feed_tokens
WHERE starts_with(token, '#')
GROUP BY hashtag
ORDER BY n DESC, hashtag
LIMIT 20
