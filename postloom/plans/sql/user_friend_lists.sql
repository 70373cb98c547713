SELECT user_id, screen_name, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends,
       count(friend_id) AS n_friends
FROM (SELECT user_id, screen_name FROM records QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id))
LEFT JOIN dump_follows USING (user_id)
GROUP BY user_id, screen_name
