-- uses: article_geotags
SELECT * FROM article_geotags
QUALIFY count(*) OVER (PARTITION BY wiki, page) <= 4
    AND row_number() OVER (PARTITION BY wiki, page ORDER BY is_primary DESC, id) = 1
