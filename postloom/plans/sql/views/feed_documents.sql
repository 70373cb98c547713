-- Each line, with its JSON if that is a valid object.
SELECT line_id, capture_id, line, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t]*\{') THEN line END AS document
FROM feed_lines
