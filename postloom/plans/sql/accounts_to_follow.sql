WITH paths AS (
    SELECT a.user_id, b.friend_id, count(*) AS n_paths
    FROM follows_of_others a JOIN follows_of_others b ON b.user_id = a.friend_id AND b.friend_id <> a.user_id
    GROUP BY ALL
)
SELECT user_id, friend_id AS candidate_id, n_paths,
       row_number() OVER (PARTITION BY user_id ORDER BY n_paths DESC, friend_id) AS rank
FROM paths ANTI JOIN follows USING (user_id, friend_id)
QUALIFY rank <= 20
