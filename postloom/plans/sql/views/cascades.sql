WITH RECURSIVE linked AS (
    SELECT own.*, first(friend.author_id ORDER BY friend.adopted_at DESC NULLS LAST, friend.author_id) AS parent_id
    FROM adopted own
    LEFT JOIN follows ON user_id = own.author_id
    LEFT JOIN adopted friend
      ON friend.author_id = friend_id AND friend.hashtag = own.hashtag AND friend.adopted_at < own.adopted_at
    GROUP BY ALL
), placed AS (
    SELECT *, author_id AS root_id, 0 AS depth FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT child.*, root_id, depth + 1
    FROM placed JOIN linked child ON child.hashtag = placed.hashtag AND child.parent_id = placed.author_id
)
SELECT *, count(*) OVER (PARTITION BY hashtag, root_id) AS cascade_size FROM placed
