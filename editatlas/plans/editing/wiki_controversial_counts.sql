-- uses: page_controversy
SELECT wiki, count(*) AS num_controv_articles
FROM page_controversy WHERE ns = 0 AND controversy_score >= 1000 GROUP BY wiki
