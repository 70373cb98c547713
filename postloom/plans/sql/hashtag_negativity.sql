SELECT hashtag, count(*) AS n_posts, count(n_hits) AS n_negative, count(n_hits) / count(*) AS negative_share
FROM post_tags LEFT JOIN post_hits USING (post_id)
GROUP BY hashtag
HAVING count(*) >= 10
