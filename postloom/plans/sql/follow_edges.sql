SELECT user_id, friend_id FROM dump_follows
