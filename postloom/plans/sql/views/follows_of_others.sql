SELECT * FROM follows WHERE user_id <> friend_id
