SELECT line_id, post_id, author_id, text, created_at, like_count FROM feed_posts
