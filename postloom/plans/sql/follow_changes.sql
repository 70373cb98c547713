SELECT *
FROM (
    SELECT *, 'followed' AS change FROM dump_follows ANTI JOIN follows USING (user_id, friend_id)
    UNION ALL SELECT *, 'unfollowed' FROM follows ANTI JOIN dump_follows USING (user_id, friend_id)
)
WHERE user_id IN (SELECT user_id FROM records WHERE friends IS NOT NULL)
  AND user_id IN (SELECT user_id FROM accounts WHERE friends IS NOT NULL)
