-- uses: article_anon_revisions, article_country
SELECT wiki, gid AS country_gid, iso2 AS editor_iso2, count(DISTINCT page) AS num_articles,
    count(*) AS num_revisions
FROM article_anon_revisions JOIN article_country USING (wiki, page) GROUP BY ALL
