SELECT post_id, n_hits FROM post_hits
