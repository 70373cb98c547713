SELECT post_id, count(*) FILTER (is_negative) > count(*) FILTER (NOT is_negative) AS negative
FROM post_labels
WHERE post_id IN (SELECT post_id FROM posts)
GROUP BY post_id
HAVING count(*) FILTER (is_negative) <> count(*) FILTER (NOT is_negative)
