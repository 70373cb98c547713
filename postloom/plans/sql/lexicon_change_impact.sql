WITH newer AS (SELECT DISTINCT word FROM word_entries WHERE word IS NOT NULL),
held AS (SELECT DISTINCT post_id, token AS word FROM tokens WHERE post_id IS NOT NULL),
changes AS (
    SELECT word, 'added' AS change FROM newer ANTI JOIN listed USING (word)
    UNION ALL SELECT word, 'removed' FROM listed ANTI JOIN newer USING (word)
)
SELECT word, change, count(post_id) AS n_posts,
       count(post_id) FILTER (CASE change
           WHEN 'added' THEN post_id NOT IN (SELECT post_id FROM held JOIN listed USING (word))
           ELSE post_id NOT IN (SELECT post_id FROM held JOIN newer USING (word)) END) AS n_flipped
FROM changes LEFT JOIN held USING (word)
GROUP BY word, change
