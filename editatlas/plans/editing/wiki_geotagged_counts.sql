-- uses: article_geotag_primary
SELECT wiki, count(DISTINCT page) AS num_gt_articles FROM article_geotag_primary GROUP BY wiki
