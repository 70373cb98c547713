WITH holders AS (
    SELECT DISTINCT screen_name, user_id FROM accounts WHERE screen_name IN (SELECT screen_name FROM name_requests)
), scores AS (
    SELECT screen_name, user_id, count(*) AS shared_friends
    FROM (SELECT DISTINCT screen_name, friend_id FROM holders JOIN follows USING (user_id))
    JOIN follows USING (friend_id)
    WHERE user_id IN (SELECT user_id FROM named)
    GROUP BY ALL
), answers AS (
    SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY shared_friends DESC, user_id) AS rank
    FROM scores ANTI JOIN holders USING (screen_name, user_id)
    QUALIFY rank <= 20
)
SELECT request_id, user_id AS candidate_id, shared_friends, rank FROM name_requests JOIN answers USING (screen_name)
