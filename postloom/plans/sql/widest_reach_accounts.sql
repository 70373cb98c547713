WITH RECURSIVE choices(rank, chosen, n_new) AS (
    SELECT 0::BIGINT, []::VARCHAR[], 0::BIGINT
    UNION ALL (
        SELECT rank + 1, list_append(chosen, friend_id), count(*) AS gain
        FROM choices, (SELECT list(friend_id) AS friends FROM follows_of_others GROUP BY user_id),
             unnest(friends) AS listed(friend_id)
        WHERE rank < 20 AND NOT list_has_any(friends, chosen)
        GROUP BY rank, chosen, friend_id
        ORDER BY gain DESC, friend_id
        LIMIT 1
    )
)
SELECT rank, chosen[-1] AS user_id,
       (SELECT count(*) FROM follows_of_others WHERE friend_id = chosen[-1]) AS n_followers,
       n_new, sum(n_new) OVER (ORDER BY rank)::BIGINT AS reach
FROM choices
WHERE rank > 0
ORDER BY rank
