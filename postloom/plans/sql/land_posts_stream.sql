SELECT line FROM feed_lines
