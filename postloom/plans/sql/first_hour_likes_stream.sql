SELECT p.post_id, created_at, count(DISTINCT read_at) AS n_readings, max(r.like_count) AS like_count
FROM (SELECT DISTINCT post_id, created_at FROM deliveries WHERE post_id IS NOT NULL AND created_at IS NOT NULL) p
LEFT JOIN (SELECT * FROM like_readings WHERE like_count IS NOT NULL) r
  ON r.post_id = p.post_id AND epoch_us(read_at) - epoch_us(created_at) BETWEEN 0 AND 3600000000
GROUP BY ALL
