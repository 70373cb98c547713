SELECT post_id, author_id, created_at, screen_name, followers_count, lang, valid_from AS last_seen
FROM (SELECT post_id, author_id, created_at FROM deliveries UNION SELECT post_id, author_id, created_at FROM feed_posts)
LEFT JOIN profile_versions
  ON user_id = author_id AND 1000 * valid_from::HUGEINT <= epoch_us(created_at)
 AND epoch_us(created_at) < 1000 * coalesce(valid_to, 9223372036854775807)::HUGEINT
WHERE post_id IS NOT NULL
