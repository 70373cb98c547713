WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM follows QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_friends,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
