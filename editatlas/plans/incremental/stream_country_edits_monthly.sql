-- uses: article_anon_revisions, article_country
SELECT date_trunc('month', ts)::DATE AS month, wiki, gid AS country_gid, iso2 AS editor_iso2,
    count(*) AS num_revisions
FROM article_anon_revisions JOIN article_country USING (wiki, page) GROUP BY ALL
