SELECT name, quoted_text, any_value(original_id) AS original_id, count(DISTINCT post_id) AS n_reposts,
       count(DISTINCT author_id) AS n_reposters, min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT *, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS name, text[length(name) + 7:] AS quoted_text
    FROM deliveries WHERE post_id IS NOT NULL
)
LEFT JOIN (
    SELECT text AS quoted_text, first(post_id ORDER BY created_at NULLS LAST, post_id) AS original_id
    FROM deliveries WHERE post_id IS NOT NULL GROUP BY 1
) USING (quoted_text)
WHERE name <> ''
GROUP BY name, quoted_text
ORDER BY n_reposts DESC, name, quoted_text
