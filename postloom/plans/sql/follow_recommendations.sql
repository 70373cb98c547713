WITH asked AS (SELECT user_id FROM records WHERE screen_name = 'quillon_fern')
SELECT user_id, count(*) AS shared_friends
FROM dump_follows
WHERE friend_id IN (SELECT friend_id FROM dump_follows SEMI JOIN asked USING (user_id))
  AND user_id IN (SELECT user_id FROM records WHERE screen_name IS NOT NULL)
  AND user_id NOT IN (SELECT user_id FROM asked)
GROUP BY user_id
ORDER BY shared_friends DESC, user_id
LIMIT 20
