WITH tagged AS (SELECT DISTINCT * FROM (SELECT user_id, unnest(tags) AS tag FROM accounts) WHERE tag <> ''),
pairs AS (
    SELECT a.user_id, b.user_id AS friend_id, count(*) AS shared_tags
    FROM tagged a JOIN tagged b ON a.tag = b.tag AND a.user_id <> b.user_id
    WHERE a.user_id NOT IN (SELECT user_id FROM follows GROUP BY user_id HAVING count(*) >= 5)
      AND b.user_id IN (SELECT user_id FROM named)
    GROUP BY ALL
)
SELECT user_id, friend_id AS candidate_id, shared_tags,
       row_number() OVER (PARTITION BY user_id ORDER BY shared_tags DESC, friend_id) AS rank
FROM pairs ANTI JOIN follows USING (user_id, friend_id)
QUALIFY rank <= 20
