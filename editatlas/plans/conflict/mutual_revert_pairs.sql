-- uses: revert_pairs
WITH pairs AS (
    SELECT wiki, page, a.reverter AS editor_a, a.reverted AS editor_b,
        a.num_reverts + b.num_reverts AS num_reverts,
        least(a.reverter_edits, a.reverted_edits) AS min_edits
    FROM revert_pairs a JOIN revert_pairs b USING (wiki, page)
    WHERE a.reverter = b.reverted AND a.reverted = b.reverter AND a.reverter < a.reverted
), editors AS (
    SELECT wiki, page, count(DISTINCT editor) AS num_editors
    FROM (SELECT wiki, page, unnest([editor_a, editor_b]) AS editor FROM pairs) GROUP BY ALL
)
SELECT pairs.*, num_reverts * min_edits AS weight, num_editors,
    row_number() OVER (
        PARTITION BY wiki, page ORDER BY num_reverts DESC, min_edits DESC, editor_a, editor_b
    ) = 1 AS dropped
FROM pairs JOIN editors USING (wiki, page)
