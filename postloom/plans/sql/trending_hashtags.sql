SELECT hashtag, count(*) AS n FROM tag_uses GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 20
