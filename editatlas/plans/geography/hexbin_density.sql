-- uses: article_features, distinct_revisions
SELECT layer, gid, count(DISTINCT (wiki, page)) AS num_articles, count(DISTINCT wiki) AS num_wikis,
    count(*) AS num_revisions, count(*) FILTER (contributor IS NULL) AS num_anon_revisions
FROM article_features JOIN hexbins USING (layer, gid) JOIN distinct_revisions USING (wiki, page)
WHERE ns = 0 GROUP BY layer, gid
