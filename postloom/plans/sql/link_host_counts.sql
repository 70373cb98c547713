SELECT rtrim(regexp_replace(lower(regexp_extract(token, '[Hh][Tt][Tt][Pp][Ss]?://([A-Za-z0-9.-]*)', 1)),
                            '^www\.', ''), '.') AS host,
       count(*) AS n, count(DISTINCT token) AS n_urls, count(DISTINCT author_id) AS n_authors
FROM tokens
GROUP BY host
HAVING host <> ''
