SELECT DISTINCT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM records)
