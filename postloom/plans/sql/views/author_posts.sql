SELECT author_id, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT post_id) FILTER (row_id IN (SELECT row_id FROM hits)) AS n_negative
FROM deliveries
WHERE author_id IS NOT NULL AND post_id IS NOT NULL
GROUP BY author_id
