WITH erased AS (
    SELECT post_id FROM posts WHERE author_id IN (FROM targets)
    UNION SELECT post_id FROM feed_posts WHERE author_id IN (FROM targets)
), verdicts AS (
    SELECT 'accounts' AS table_name, user_id IN (FROM targets) AS removed,
           list_has_any(friends, (SELECT list(user_id) FROM targets)) AS edited
    FROM accounts
    UNION ALL SELECT 'posts', author_id IN (FROM targets) OR post_id IN (FROM erased), false FROM posts
    UNION ALL SELECT 'feed_lines', author_id IN (FROM targets) OR post_id IN (FROM erased), false
              FROM feed_lines LEFT JOIN feed_posts USING (line_id)
    UNION ALL SELECT 'like_readings', post_id IN (FROM erased), false FROM like_readings
    UNION ALL SELECT 'post_labels', post_id IN (FROM erased), false FROM post_labels
    UNION ALL SELECT 'user_lines', user_id IN (FROM targets), false FROM user_lines LEFT JOIN records USING (line_id)
)
SELECT table_name, count(*) FILTER (removed) AS n_removed,
       count(verdicts.table_name) FILTER (removed IS NOT true) AS n_kept,
       count(*) FILTER (edited AND removed IS NOT true) AS n_edited
FROM unnest(['accounts', 'posts', 'feed_lines', 'like_readings', 'post_labels', 'user_lines']) AS names(table_name)
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name
