WITH RECURSIVE members AS (
    SELECT line_id, received_at, NULL::VARCHAR AS path, document::JSON AS value
    FROM feed_documents WHERE document IS NOT NULL
    UNION ALL
    SELECT line_id, received_at,
           CASE WHEN json_type(members.value) = 'ARRAY' THEN members.path || '[]'
                ELSE concat_ws('.', members.path, child.key) END,
           child.value
    FROM members, json_each(members.value) child
    WHERE json_type(members.value) IN ('OBJECT', 'ARRAY')
)
SELECT path,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                             WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value)) END AS kind,
       count(DISTINCT line_id) AS n_lines, min(received_at) AS first_seen
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
