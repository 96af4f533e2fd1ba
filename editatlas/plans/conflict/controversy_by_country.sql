-- uses: article_country, page_scores
SELECT wiki, gid, count(*) AS num_articles,
    count(*) FILTER (controversy_score >= 1000) AS num_controv_articles,
    avg((controversy_score >= 1000)::INT) AS share_controv_articles,
    first(page ORDER BY controversy_score DESC, page) AS top_page,
    max(controversy_score) AS top_score,
    first(title ORDER BY controversy_score DESC, page) AS top_title
FROM article_country JOIN page_scores USING (wiki, page)
LEFT JOIN (SELECT DISTINCT * FROM wiki_pages) USING (wiki, page)
GROUP BY wiki, gid
