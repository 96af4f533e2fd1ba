-- uses: mutual_revert_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT wiki, unnest([editor_a, editor_b]) AS editor, unnest([editor_b, editor_a]) other
    FROM mutual_revert_pairs WHERE editor_a != '' AND editor_b != ''
), reached AS (
    SELECT wiki, editor, editor AS start FROM links
    UNION SELECT wiki, other, start FROM reached JOIN links USING (wiki, editor)
)
SELECT wiki, editor, group_id, group_size, count(*) AS num_opponents
FROM (SELECT wiki, editor, min(start) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN links USING (wiki, editor) GROUP BY ALL
