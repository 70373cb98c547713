SELECT hashtag, count(DISTINCT author_id) AS n_authors, count(DISTINCT user_id) AS reach
FROM (SELECT DISTINCT hashtag, author_id FROM tag_uses WHERE author_id IS NOT NULL)
LEFT JOIN follows ON friend_id = author_id
GROUP BY hashtag
