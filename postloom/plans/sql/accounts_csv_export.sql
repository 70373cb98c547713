SELECT nullif(user_id, '') AS user_id, nullif(screen_name, '') AS screen_name,
       CASE WHEN list_count(tags) = 0 THEN '[]'
            ELSE '[ "' || list_aggregate(tags, 'string_agg', '", "') || '" ]' END AS tags,
       followers_count, friends_count, nullif(lang, '') AS lang, last_seen, nullif(last_post_id, '') AS last_post_id,
       CASE WHEN list_count(friends) = 0 THEN '[]'
            ELSE '[ "' || list_aggregate(friends, 'string_agg', '", "') || '" ]' END AS friends
FROM accounts
