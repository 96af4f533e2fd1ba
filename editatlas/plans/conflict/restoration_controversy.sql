-- uses: ordered_revisions, content_restorations, editor_edit_counts
WITH reverts AS (
    SELECT r.wiki, r.page, r.editor AS reverter, u.editor AS reverted, num_edits
    FROM ordered_revisions r JOIN content_restorations USING (wiki, page, revision)
    JOIN editor_edit_counts USING (wiki, page, editor)
    JOIN ordered_revisions u
        ON u.wiki = r.wiki AND u.page = r.page AND u.number = r.number - num_undone
), pairs AS (
    SELECT wiki, page, least(reverter, reverted) AS a, greatest(reverter, reverted) AS b,
        count(*) AS m, min(num_edits) AS n
    FROM reverts GROUP BY ALL HAVING count(DISTINCT reverter) = 2
)
SELECT wiki, page, count(*) AS num_pairs, len(list_distinct(list(a) || list(b))) AS num_editors,
    (num_editors * (sum(m * n) - first(m * n ORDER BY m DESC, n DESC)))::BIGINT controversy_score
FROM pairs GROUP BY wiki, page
