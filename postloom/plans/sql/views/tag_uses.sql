SELECT * EXCLUDE (token), token AS hashtag FROM tokens WHERE starts_with(token, '#')
