WITH RECURSIVE links AS (
    SELECT user_id, friend_id FROM follows INTERSECT SELECT friend_id, user_id FROM follows
), labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM accounts
    UNION ALL
    SELECT friend_id, min(changed.component_id)
    FROM labels changed
    JOIN links ON links.user_id = changed.user_id
    JOIN recurring.labels known ON known.user_id = friend_id AND changed.component_id < known.component_id
    GROUP BY friend_id
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
