WITH named_follows AS (SELECT * FROM follows SEMI JOIN named USING (user_id))
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared_friends DESC, candidate_id) AS rank
FROM (
    SELECT a.user_id, b.user_id AS candidate_id, count(*) AS shared_friends
    FROM named_follows a JOIN named_follows b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
    GROUP BY ALL
)
QUALIFY rank <= 20
