SELECT line_id, received_at::DATE AS received_day, post_id, text FROM feed_posts
