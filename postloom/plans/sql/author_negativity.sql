SELECT author_id, screen_name, followers_count, n_posts, n_negative, n_negative / n_posts AS negative_share
FROM author_posts LEFT JOIN profiles ON user_id = author_id
WHERE n_negative > 0
