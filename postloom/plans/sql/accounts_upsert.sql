SELECT *
FROM (
    SELECT user_id, screen_name, followers_count, last_seen,
           CASE WHEN ids IS NOT NULL
                THEN coalesce(array_to_string(list_sort(list_distinct([id FOR id IN ids IF id <> ''])), ','), '')
           END AS friends,
           source
    FROM (
        SELECT user_id, screen_name, followers_count, last_seen, friends AS ids, 'stored' AS source FROM accounts
        UNION ALL SELECT user_id, screen_name, followers_count, last_seen, friends, 'dump' FROM records
    )
)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY last_seen DESC NULLS LAST, source, screen_name DESC NULLS LAST, followers_count DESC NULLS LAST,
             friends DESC NULLS LAST
) = 1
