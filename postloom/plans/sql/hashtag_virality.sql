WITH RECURSIVE placed AS MATERIALIZED (
    SELECT * FROM cascades WHERE cascade_size > 1
), ancestry AS (
    SELECT hashtag, author_id, author_id AS ancestor_id FROM placed
    UNION ALL
    SELECT placed.hashtag, ancestry.author_id, parent_id
    FROM ancestry JOIN placed ON placed.hashtag = ancestry.hashtag AND placed.author_id = ancestor_id AND depth > 0
), lineages AS (
    SELECT placed.*, list(ancestor_id) AS line FROM placed JOIN ancestry USING (hashtag, author_id) GROUP BY ALL
)
-- The way between two authors passes through the ancestors that they do not share.
SELECT hashtag, root_id, one.cascade_size, max(one.depth) AS depth,
       min(one.adopted_at) AS started_at, max(one.adopted_at) AS ended_at,
       avg(len(one.line) + len(two.line) - 2 * len(list_intersect(one.line, two.line))) AS virality
FROM lineages one JOIN lineages two USING (hashtag, root_id)
WHERE one.author_id <> two.author_id
GROUP BY ALL
