SELECT DISTINCT post_id, hashtag FROM tag_uses WHERE post_id IS NOT NULL
