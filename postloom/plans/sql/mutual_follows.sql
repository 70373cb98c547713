SELECT user_id,
       (SELECT count(*) FROM follows_of_others f WHERE f.user_id = ids.user_id) AS n_friends,
       (SELECT count(*) FROM follows_of_others f WHERE f.friend_id = ids.user_id) AS n_followers,
       (SELECT count(*) FROM follows_of_others f JOIN follows_of_others back
          ON back.user_id = f.friend_id AND back.friend_id = f.user_id WHERE f.user_id = ids.user_id) AS n_mutual
FROM (SELECT user_id FROM accounts UNION SELECT friend_id FROM follows) ids
