SELECT post_id, max(n) AS n_hits
FROM (SELECT row_id, post_id, count(*) AS n FROM hits WHERE post_id IS NOT NULL GROUP BY ALL)
GROUP BY post_id
