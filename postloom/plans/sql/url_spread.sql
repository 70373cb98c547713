SELECT url, count(*) AS n_authors, first(author_id ORDER BY posted, author_id) AS first_author_id,
       min(posted) AS first_at, list(posted ORDER BY posted)[5] AS fifth_at
FROM (
    SELECT token AS url, author_id, min(created_at) AS posted
    FROM tokens WHERE contains(token, 'http') AND author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
GROUP BY url
HAVING count(*) >= 5
