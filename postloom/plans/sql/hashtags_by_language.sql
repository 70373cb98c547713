WITH languages AS (
    SELECT user_id, lower(lang) AS language FROM accounts
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_seen DESC NULLS LAST, lang DESC NULLS LAST) = 1
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, hashtag) AS rank
FROM (
    SELECT coalesce(language, 'und') AS lang, hashtag, count(*) AS n
    FROM tag_uses LEFT JOIN languages ON user_id = author_id GROUP BY ALL
)
QUALIFY rank <= 20
