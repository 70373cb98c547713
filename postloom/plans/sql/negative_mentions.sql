SELECT name, count(DISTINCT post_id) AS n_posts, count(DISTINCT post_id) FILTER (negative) AS n_negative,
       count(DISTINCT author_id) FILTER (negative) AS n_negative_authors
FROM (
    SELECT post_id, author_id, lower(regexp_extract(token, '^@([A-Za-z0-9_]*)', 1)) AS name,
           row_id IN (SELECT row_id FROM hits) AS negative
    FROM tokens WHERE post_id IS NOT NULL
)
WHERE name <> ''
GROUP BY name
