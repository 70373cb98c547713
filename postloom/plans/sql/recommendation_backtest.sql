WITH made AS (
    SELECT * FROM dump_follows WHERE user_id <> friend_id AND user_id IN (SELECT user_id FROM accounts)
    EXCEPT SELECT * FROM follows
), pairs AS (
    SELECT a.user_id, b.user_id AS friend_id, count(*) AS shared
    FROM follows a JOIN follows b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
    WHERE a.user_id IN (SELECT user_id FROM made) AND b.user_id IN (SELECT user_id FROM named)
    GROUP BY ALL
), ranked AS (
    SELECT user_id, friend_id, row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, friend_id) AS rank
    FROM pairs ANTI JOIN follows USING (user_id, friend_id)
)
SELECT k, count(DISTINCT user_id) AS n_users, count(user_id) AS n_new, count(*) FILTER (rank <= k) AS n_hits,
       count(DISTINCT user_id) FILTER (rank <= k) AS n_users_hit
FROM (VALUES (1), (5), (20)) cutoffs(k)
LEFT JOIN (SELECT * FROM made LEFT JOIN ranked USING (user_id, friend_id)) ON true
GROUP BY k
