SELECT word, count(*) AS n FROM hits GROUP BY word ORDER BY n DESC, word
