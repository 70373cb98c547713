WITH RECURSIVE reaches(user_id, other) AS (
    SELECT user_id, user_id FROM (SELECT user_id FROM accounts UNION SELECT friend_id FROM follows)
    UNION
    SELECT reaches.user_id, friend_id FROM reaches JOIN follows ON follows.user_id = other
)
SELECT user_id, min(other) AS circle_id, count(*) AS circle_size
FROM (SELECT user_id, other FROM reaches INTERSECT SELECT other, user_id FROM reaches)
GROUP BY user_id
