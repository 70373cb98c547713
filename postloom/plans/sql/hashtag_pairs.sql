WITH held AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS n FROM post_tags)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n_posts,
       count(*)::DOUBLE * (SELECT count(DISTINCT post_id) FROM posts) / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.n, b.n
HAVING count(*) >= 3
