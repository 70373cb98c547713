SELECT line_id, capture_id, received_at,
       document ->> '$.data.id' AS post_id,
       document ->> '$.data.author_id' AS author_id,
       document ->> '$.data.text' AS text,
       CASE WHEN regexp_full_match(document ->> '$.data.created_at', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast(document ->> '$.data.created_at' AS TIMESTAMPTZ))) END AS created_at,
       CASE WHEN json_type(document, '$.data.public_metrics.like_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.data.public_metrics.like_count' AS BIGINT) END AS like_count
FROM feed_documents
WHERE json_type(document, '$.data') = 'OBJECT'
