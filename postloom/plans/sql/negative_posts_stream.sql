SELECT line_id, received_at, post_id, count(*) AS n_hits, string_agg(DISTINCT word, ' ' ORDER BY word) AS words
FROM feed_tokens JOIN listed ON token = word
GROUP BY line_id, received_at, post_id
