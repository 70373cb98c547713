SELECT user_id, screen_name, followers_count
FROM accounts
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY last_seen DESC NULLS LAST, screen_name DESC NULLS LAST, followers_count DESC NULLS LAST
) = 1
