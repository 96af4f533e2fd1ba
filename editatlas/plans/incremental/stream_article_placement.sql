-- uses: article_geotag_primary, article_country
SELECT wiki, page, gid, id, lat, lon
FROM article_country JOIN article_geotag_primary USING (wiki, page)
