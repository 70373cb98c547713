SELECT user_id, screen_name, n_followers, followers_count
FROM (SELECT friend_id AS user_id, count(*) AS n_followers FROM follows_of_others GROUP BY friend_id)
LEFT JOIN profiles USING (user_id)
ORDER BY n_followers DESC, user_id
LIMIT 20
