-- The records of the user dump. A missing friend list is null.
SELECT line_id, trim(part.id, ' ') AS user_id, nullif(trim(part.name, ' '), '') AS screen_name,
       CASE WHEN regexp_full_match(part.followers, ' *[+-]?[0-9]+ *')
            THEN try_cast(part.followers AS INTEGER) END AS followers_count,
       CASE WHEN regexp_full_match(part.following, ' *[+-]?[0-9]+ *')
            THEN try_cast(part.following AS INTEGER) END AS friends_count,
       nullif(trim(part.lang, ' '), '') AS lang,
       CASE WHEN regexp_full_match(part.seen, ' *[+-]?[0-9]+ *') THEN try_cast(part.seen AS BIGINT) END AS last_seen,
       CASE WHEN trim(part.friends, ' ') <> '' THEN
           [id FOR id IN string_split(regexp_replace(part.friends, '[\[\]"+ \t\n\x0B\f\r]', '', 'g'), ',') IF id <> '']
       END AS friends
FROM (
    SELECT line_id, regexp_extract(
        line,
        '^([^,]*),([^,]*), *(?:\[[^\]]*\][^,]*|[^\[, ][^,]*|),([^,]*),([^,]*),([^,]*),([^,]*),[^,]*(?:,(.*))?$',
        ['id', 'name', 'followers', 'following', 'lang', 'seen', 'friends']
    ) AS part
    FROM user_lines
)
WHERE trim(part.id, ' ') NOT IN ('', 'id')
