SELECT date_trunc('hour', received_at) AS window_start, hashtag, count(DISTINCT row_id) AS n_rows,
       count(DISTINCT row_id) FILTER (row_id IN (SELECT row_id FROM hits)) AS n_negative
FROM tag_uses
GROUP BY window_start, hashtag
HAVING n_rows >= 5 AND 5 * n_negative >= 2 * n_rows
