SELECT created_at, 'hashtag' AS kind, hashtag AS term FROM tag_uses
UNION ALL SELECT created_at, 'url', token FROM tokens WHERE contains(token, 'http')
UNION ALL SELECT created_at, 'negative_word', word FROM hits
