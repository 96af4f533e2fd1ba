-- uses: article_country, distinct_revisions
WITH counts AS (
    SELECT gid, name, pop_est, count(DISTINCT wiki || '/' || page) AS num_articles,
        count(DISTINCT wiki) AS num_wikis, count(revision) AS num_revisions,
        count(DISTINCT wiki || '/' || contributor) AS num_contributors
    FROM countries
    LEFT JOIN (FROM article_country JOIN distinct_revisions USING (wiki, page) WHERE ns = 0)
        USING (gid)
    GROUP BY gid, name, pop_est
)
SELECT * EXCLUDE (pop_est),
    CASE WHEN pop_est > 0 THEN num_articles * 1000000 / pop_est END AS articles_per_million
FROM counts
