WITH RECURSIVE enough AS (
    SELECT greatest(3, (count(DISTINCT author_id) + 499) // 500) AS n FROM adopted
), occurrences AS (
    SELECT author_id, adopted_at, hashtag AS sequence, 1 AS length, count(*) OVER (PARTITION BY hashtag) AS n_authors,
           0::BIGINT AS n_started
    FROM adopted
    UNION ALL
    SELECT next.author_id, next.adopted_at, sequence || ' ' || hashtag, length + 1,
           count(*) OVER (PARTITION BY sequence, hashtag), n_authors
    FROM occurrences
    JOIN adopted next ON next.author_id = occurrences.author_id AND next.adopted_at > occurrences.adopted_at
    WHERE length < 3 AND n_authors >= (SELECT n FROM enough)
)
SELECT DISTINCT sequence, length, n_authors, n_authors / n_started AS confidence
FROM occurrences
WHERE length > 1 AND n_authors >= (SELECT n FROM enough)
