SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, hashtag) AS rank
FROM (
    SELECT user_id, hashtag, count(*) AS n_friends
    FROM follows_of_others JOIN (SELECT DISTINCT hashtag, author_id FROM tag_uses) ON friend_id = author_id
    GROUP BY ALL
)
QUALIFY rank <= 5
