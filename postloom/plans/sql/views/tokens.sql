SELECT row_id, post_id, author_id, created_at, received_at, unnest(token_list) AS token FROM deliveries
