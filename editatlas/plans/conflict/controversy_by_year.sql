-- uses: distinct_revisions, revert_events
WITH years AS (
    SELECT DISTINCT wiki, page, year AS until FROM distinct_revisions
), pairs AS (
    SELECT wiki, page, until, least(reverter, reverted) AS a, greatest(reverter, reverted) AS b,
        count(*) AS m
    FROM revert_events JOIN distinct_revisions USING (wiki, page, revision)
    JOIN years USING (wiki, page)
    WHERE year <= until GROUP BY ALL HAVING count(DISTINCT reverter) = 2
), sides AS (
    SELECT wiki, page, until, a, b, m, editor, count(*) AS edits
    FROM (SELECT *, unnest([a, b]) AS editor FROM pairs)
    JOIN distinct_revisions USING (wiki, page, editor) WHERE year <= until GROUP BY ALL
), sums AS (
    SELECT wiki, page, until, count(*) AS num_pairs,
        len(list_distinct(list(a) || list(b))) AS num_editors,
        sum(m * n) - first(m * n ORDER BY m DESC, n DESC) AS rest
    FROM (SELECT wiki, page, until, a, b, m, min(edits) AS n FROM sides GROUP BY ALL)
    GROUP BY wiki, page, until
)
SELECT wiki, page, until AS year, num_pairs, num_editors,
    (rest * num_editors)::BIGINT AS controversy_score
FROM sums WHERE rest > 0
