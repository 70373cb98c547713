SELECT line_id, user_id, screen_name, followers_count, friends_count FROM records
