SELECT line_id, received_at, post_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS token FROM feed_posts
