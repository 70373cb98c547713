SELECT line_id,
       CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS INTEGER) END AS id,
       nullif(fields[2], '') AS word
FROM (
    SELECT line_id,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lexicon_lines
    WHERE regexp_matches(line, '[^ \t\n\x0B\f\r]')
)
