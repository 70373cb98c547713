WITH phrases AS (
    SELECT DISTINCT regexp_extract_all(lower(word), '[\p{L}\p{M}\p{Nd}]+') AS parts FROM lexicon
), places AS (
    SELECT row_id, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS words FROM deliveries)
)
SELECT array_to_string(parts, ' ') AS phrase, count(*) AS n, count(DISTINCT row_id) AS n_rows
FROM places JOIN phrases ON word = parts[1]
WHERE words[place:place + len(parts) - 1] = parts
GROUP BY phrase
