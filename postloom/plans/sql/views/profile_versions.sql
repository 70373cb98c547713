SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT user_id, screen_name, followers_count, lang, last_seen AS valid_from
    FROM (SELECT * FROM accounts UNION ALL BY NAME SELECT * FROM records)
    WHERE last_seen IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, last_seen
        ORDER BY screen_name DESC NULLS LAST, followers_count DESC NULLS LAST, lang DESC NULLS LAST
    ) = 1
)
