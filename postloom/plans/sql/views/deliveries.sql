-- The archive's rows, numbered, with their tokens.
SELECT row_number() OVER () AS row_id, post_id, author_id, text, like_count,
       make_timestamp(epoch_us(created_at)) AS created_at,
       make_timestamp(epoch_us(received_at)) AS received_at,
       regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS token_list
FROM posts
