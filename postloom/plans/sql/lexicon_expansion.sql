SELECT token AS word, count(DISTINCT post_id) FILTER (negative) AS n_negative,
       count(DISTINCT post_id) FILTER (NOT negative) AS n_harmless, n_negative / (n_negative + n_harmless + 2) AS score
FROM tokens JOIN judged USING (post_id)
WHERE token NOT IN (SELECT word FROM listed) AND token[1] NOT IN ('#', '@') AND NOT contains(token, 'http')
GROUP BY token
HAVING n_negative >= 2
ORDER BY score DESC, n_negative DESC, word
LIMIT 50
