SELECT nfc_normalize(lower(regexp_extract(hashtag, '^#([\p{L}\p{M}\p{Nd}_]*)', 1))) AS tag,
       count(*) AS n, count(DISTINCT author_id) AS n_authors, count(DISTINCT hashtag) AS n_spellings
FROM tag_uses
GROUP BY tag
HAVING tag <> ''
ORDER BY n_authors DESC, tag
