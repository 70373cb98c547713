WITH RECURSIVE reached(user_id, hops) USING KEY (user_id) AS (
    SELECT user_id, 0 FROM targets
    UNION ALL
    SELECT DISTINCT friend_id, hops + 1
    FROM reached JOIN follows USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached)
)
SELECT user_id, hops FROM reached
