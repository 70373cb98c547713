WITH neighbours AS (
    SELECT user_id, friend_id AS other FROM follows_of_others UNION SELECT friend_id, user_id FROM follows_of_others
), closed AS (
    SELECT a.user_id, count(*) AS n
    FROM neighbours a
    JOIN neighbours b ON b.user_id = a.user_id AND a.other < b.other
    JOIN neighbours c ON c.user_id = a.other AND c.other = b.other
    GROUP BY a.user_id
)
SELECT user_id, degree, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree = 1 THEN 0 ELSE n_triangles / (degree * (degree - 1) / 2) END AS clustering
FROM (SELECT user_id, count(*) AS degree FROM neighbours GROUP BY user_id) LEFT JOIN closed USING (user_id)
