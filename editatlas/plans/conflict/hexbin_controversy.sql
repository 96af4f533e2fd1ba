-- uses: article_features, page_scores
SELECT layer, gid, count(*) AS num_articles, count(*) FILTER (controversy_score > 0) num_contested,
    count(*) FILTER (controversy_score >= 1000) AS num_controv_articles,
    count(DISTINCT wiki) FILTER (controversy_score > 0) AS contested_wikis,
    max(controversy_score) AS top_score,
    first(wiki ORDER BY controversy_score DESC, wiki, page) AS top_wiki,
    first(page ORDER BY controversy_score DESC, wiki, page) AS top_page
FROM article_features JOIN hexbins USING (layer, gid) JOIN page_scores USING (wiki, page)
GROUP BY layer, gid HAVING top_score > 0
