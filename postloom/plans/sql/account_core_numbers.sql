-- Peeling: the links of accounts with fewer than k go, and when there are none such, k rises.
WITH RECURSIVE links AS (
    SELECT user_id, friend_id FROM follows_of_others UNION SELECT friend_id, user_id FROM follows_of_others
), peeled AS (
    SELECT user_id, friend_id, 1::BIGINT AS k FROM links
    UNION ALL
    SELECT user_id, friend_id, if(min(weaker) OVER () >= k, k + 1, k)
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY friend_id)) AS weaker
        FROM peeled
    )
    QUALIFY weaker >= k
)
SELECT user_id, count(friend_id) FILTER (k = 1) AS degree, max(k) - 1 AS core_number
FROM (SELECT * FROM peeled UNION ALL SELECT user_id, NULL, 1 FROM accounts)
GROUP BY user_id
