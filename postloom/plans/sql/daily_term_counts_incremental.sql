SELECT created_at::DATE AS day, kind, term, count(*) AS n FROM terms WHERE created_at IS NOT NULL GROUP BY ALL
