SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM (
    SELECT min_hits,
           count(*) FILTER (negative AND n >= min_hits) AS tp, count(*) FILTER (NOT negative AND n >= min_hits) AS fp,
           count(*) FILTER (negative AND n < min_hits) AS fn, count(*) FILTER (NOT negative AND n < min_hits) AS tn
    FROM (VALUES (1), (2), (3)) thresholds(min_hits)
    LEFT JOIN (SELECT negative, coalesce(n_hits, 0) AS n FROM judged LEFT JOIN post_hits USING (post_id)) ON true
    GROUP BY min_hits
)
