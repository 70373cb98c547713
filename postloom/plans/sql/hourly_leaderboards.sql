SELECT *, row_number() OVER (PARTITION BY window_start, kind ORDER BY n DESC, term) AS rank
FROM (
    SELECT date_trunc('hour', created_at) AS window_start, kind, term, count(*) AS n
    FROM terms WHERE created_at IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 20
