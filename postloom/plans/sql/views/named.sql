SELECT DISTINCT user_id FROM accounts WHERE screen_name IS NOT NULL
