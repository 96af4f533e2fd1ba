-- uses: article_reg_edits, article_country
WITH totals AS (
    SELECT wiki, contributor, sum(num_revisions)::BIGINT AS num_revisions, count(*) AS num_articles
    FROM article_reg_edits SEMI JOIN article_country USING (wiki, page) GROUP BY ALL
), parts AS (
    SELECT wiki, contributor, gid, sum(num_revisions) AS n
    FROM article_reg_edits JOIN article_country USING (wiki, page) GROUP BY ALL
)
SELECT wiki, contributor, num_revisions, num_articles, count(*) AS num_countries,
    first(gid ORDER BY n DESC, gid) AS top_gid, max(n) / num_revisions AS top_share
FROM totals JOIN parts USING (wiki, contributor)
GROUP BY wiki, contributor, num_revisions, num_articles
