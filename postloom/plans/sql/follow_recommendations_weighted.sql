SELECT user_id, count(*) AS shared_friends, sum(1 / ln(d)) AS score
FROM (SELECT *, count(*) OVER (PARTITION BY friend_id) AS d FROM follows)
WHERE friend_id IN (SELECT friend_id FROM follows SEMI JOIN targets USING (user_id))
  AND user_id IN (SELECT user_id FROM named EXCEPT SELECT user_id FROM targets)
GROUP BY user_id
ORDER BY round(score, 9) DESC, user_id
LIMIT 20
