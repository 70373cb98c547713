SELECT line_id, id, word,
       CASE WHEN word IS NULL THEN 'empty'
            WHEN regexp_matches(word, '[ \t\n\x0B\f\r]') THEN 'unmatchable'
            WHEN line_id > min(line_id) OVER (PARTITION BY word) THEN 'repeat'
            ELSE 'usable' END AS status
FROM word_entries
