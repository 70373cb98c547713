SELECT capture_id, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank, count(*) FILTER (post) AS n_posts,
       count(document) FILTER (NOT post) AS n_notices, count(*) FILTER (document IS NULL AND NOT blank) AS n_malformed,
       count(DISTINCT document ->> '$.data.id') AS n_post_ids,
       min(received_at) AS first_at, max(received_at) AS last_at, coalesce(max(gap), 0) AS longest_gap_us
FROM (
    SELECT *, NOT regexp_matches(line, '[^ \t\n\x0B\f\r]') AS blank,
           line_id IN (SELECT line_id FROM feed_posts) AS post,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY capture_id ORDER BY received_at)) AS gap
    FROM feed_documents
)
GROUP BY capture_id
