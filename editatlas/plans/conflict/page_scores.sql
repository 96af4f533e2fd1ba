-- The score, size and last namespace of each page that has revisions.
-- uses: ordered_revisions, mutual_revert_pairs
SELECT wiki, page, arg_max(ns, number) AS last_ns, count(*) AS num_revisions,
    coalesce(any_value(score), 0)::BIGINT AS controversy_score
FROM ordered_revisions
LEFT JOIN (
    SELECT wiki, page, sum(weight * num_editors) AS score
    FROM mutual_revert_pairs WHERE NOT dropped GROUP BY ALL
) USING (wiki, page)
GROUP BY wiki, page
