-- The named users, numbered from the best known.
SELECT *, lower(screen_name) AS name, row_number() OVER (ORDER BY followers_count DESC NULLS LAST, user_id) AS standing
FROM profiles
WHERE screen_name <> ''
