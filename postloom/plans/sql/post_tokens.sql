SELECT post_id, token FROM tokens
