-- uses: article_geotags
SELECT * FROM article_geotags QUALIFY count(*) OVER (PARTITION BY wiki, page) <= 4
