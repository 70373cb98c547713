WITH RECURSIVE moves AS (
    -- A null friend stands for the way back to the targets.
    SELECT user_id, friend_id, 0.85::DOUBLE / count(*) OVER (PARTITION BY user_id) AS part FROM follows_of_others
    UNION ALL SELECT DISTINCT user_id, NULL, 0.15::DOUBLE FROM follows_of_others
), walk AS (
    SELECT 0 AS step, user_id, 1 / count(*) OVER () AS score FROM targets
    UNION ALL
    SELECT step + 1, coalesce(friend_id, home.user_id), sum(score * coalesce(part, 1) * coalesce(home.portion, 1))
    FROM walk
    LEFT JOIN moves USING (user_id)
    LEFT JOIN (SELECT user_id, 1 / count(*) OVER () AS portion FROM targets) home ON friend_id IS NULL
    WHERE step < 10
    GROUP BY ALL
)
SELECT user_id, score
FROM walk
WHERE step = 10
  AND user_id NOT IN (SELECT user_id FROM targets UNION SELECT friend_id FROM follows SEMI JOIN targets USING (user_id))
ORDER BY round(score, 12) DESC, user_id
LIMIT 20
