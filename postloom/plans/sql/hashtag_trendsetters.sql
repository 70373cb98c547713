SELECT passed.author_id, n_passed_on, count(hashtag) AS n_started,
       coalesce(sum(cascade_size - 1), 0)::BIGINT AS n_reached,
       first(hashtag ORDER BY cascade_size DESC, hashtag) AS top_hashtag, max(cascade_size) AS top_size
FROM (SELECT parent_id AS author_id, count(*) AS n_passed_on FROM cascades WHERE depth > 0 GROUP BY ALL) passed
LEFT JOIN (SELECT * FROM cascades WHERE depth = 0 AND cascade_size > 1) roots USING (author_id)
GROUP BY ALL
