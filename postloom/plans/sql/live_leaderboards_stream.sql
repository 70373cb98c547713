SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, term) AS rank
FROM (
    SELECT 'hashtag' AS kind, token AS term, count(*) AS n FROM feed_tokens WHERE starts_with(token, '#') GROUP BY token
    UNION ALL SELECT 'url', token, count(*) FROM feed_tokens WHERE contains(token, 'http') GROUP BY token
    UNION ALL SELECT 'negative_word', token, count(*) FROM feed_tokens JOIN listed ON token = word GROUP BY token
)
QUALIFY rank <= 20
