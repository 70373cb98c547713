SELECT hashtag, count(*) AS n_posts, sum(likes)::BIGINT AS total_likes,
       first(post_id ORDER BY likes DESC, post_id) AS top_post_id
FROM post_tags
JOIN (SELECT post_id, coalesce(max(like_count), 0) AS likes FROM posts GROUP BY post_id) USING (post_id)
GROUP BY hashtag
ORDER BY total_likes DESC, hashtag
LIMIT 20
