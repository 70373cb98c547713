SELECT user_id, coalesce(sum(n_posts), 0)::BIGINT AS n_posts, coalesce(sum(n_negative), 0)::BIGINT AS n_negative,
       sum(n_negative) / sum(n_posts) AS negative_share
FROM (SELECT DISTINCT user_id FROM accounts)
LEFT JOIN follows_of_others USING (user_id)
LEFT JOIN author_posts ON author_id = friend_id
GROUP BY user_id
