-- uses: distinct_revisions, page_scores
WITH earlier AS (
    SELECT *, count(*) OVER (PARTITION BY wiki, page, editor) AS edits,
        lag(nullif(sha1, '')) OVER (PARTITION BY wiki, page ORDER BY pos, revision) AS parent
    FROM distinct_revisions WHERE dump_date < (SELECT max(dump_date) FROM revision_history)
), reverts AS (
    SELECT *, lag(editor) OVER (PARTITION BY wiki, page, parent ORDER BY pos, revision) AS reverted
    FROM earlier WHERE parent IS NOT NULL
), pairs AS (
    SELECT wiki, page, least(editor, reverted) AS a, greatest(editor, reverted) AS b,
        count(*) AS m, min(edits) AS n
    FROM reverts WHERE editor != reverted GROUP BY ALL HAVING count(DISTINCT editor) = 2
), scores AS (
    SELECT wiki, page, len(list_distinct(list(a) || list(b)))
        * (sum(m * n) - first(m * n ORDER BY m DESC, n DESC)) AS score
    FROM pairs GROUP BY wiki, page
), stored AS (
    SELECT wiki, page, count(*) AS old_revisions, coalesce(any_value(score), 0)::BIGINT AS old_score
    FROM earlier LEFT JOIN scores USING (wiki, page) GROUP BY wiki, page
)
SELECT wiki, page, old_score, controversy_score,
    num_revisions IS DISTINCT FROM old_revisions AS rescored
FROM page_scores LEFT JOIN stored USING (wiki, page)
