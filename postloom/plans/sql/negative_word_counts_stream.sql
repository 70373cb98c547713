SELECT token AS word, count(*) AS n
FROM feed_tokens
WHERE token IN (SELECT word FROM word_entries)
GROUP BY token
ORDER BY n DESC, token
