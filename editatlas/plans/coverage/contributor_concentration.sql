-- uses: article_reg_edits, article_country
WITH counts AS (
    SELECT gid, wiki, contributor, sum(num_revisions) AS n
    FROM article_reg_edits JOIN article_country USING (wiki, page) GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY gid) AS total,
        sum(n) OVER (PARTITION BY gid ORDER BY n DESC, wiki, contributor) - n AS above
    FROM counts
), differences AS (
    SELECT gid, sum(abs(a.n - b.n)) AS spread FROM counts a JOIN counts b USING (gid) GROUP BY gid
)
SELECT gid, count(*) AS num_contributors, sum(n)::BIGINT AS num_revisions,
    max(n) / sum(n) AS top_share, count(*) FILTER (2 * above < total) AS contributors_for_half,
    any_value(spread) / (2 * count(*) * sum(n)) AS gini
FROM ranked JOIN differences USING (gid) GROUP BY gid
