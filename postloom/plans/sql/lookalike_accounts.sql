-- DuckDB counts edits in bytes, so each pair beyond ASCII is first written in an alphabet of its own.
WITH compared AS (
    SELECT own.user_id, own.screen_name, other.user_id AS other_id, other.screen_name AS other_name, other.standing,
           if(strlen(own.name || other.name) = length(own.name || other.name),
              levenshtein(own.name, other.name),
              levenshtein(translate(own.name, own.name || other.name, letters),
                          translate(other.name, own.name || other.name, letters))) AS n_edits
    FROM standings own, standings other, (SELECT string_agg(chr(range::INTEGER), '') AS letters FROM range(1, 128))
    WHERE n_edits <= 2
)
SELECT user_id, screen_name, arg_min(other_id, standing) AS original_id, arg_min(other_name, standing) AS original_name,
       arg_min(n_edits, standing)::INTEGER AS n_edits
FROM compared
GROUP BY user_id, screen_name
HAVING original_id <> user_id
