SELECT friend_id, count(*) AS n_followers
FROM (
    SELECT unnest(list_distinct(friends)) AS friend_id
    FROM (
        SELECT friends FROM records WHERE friends IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_seen DESC NULLS LAST, line_id DESC) = 1
    )
)
GROUP BY friend_id
