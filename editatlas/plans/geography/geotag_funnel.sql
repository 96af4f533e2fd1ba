-- uses: article_geotags, article_geotag_primary, article_country
SELECT wiki, count(*) AS num_articles, count(*) FILTER (tags IS NULL) AS num_untagged,
    count(*) FILTER (tags > 4) AS num_overtagged,
    count(id) FILTER (lat + lon IS NULL) AS num_no_coordinates,
    count(lat + lon) FILTER (places IS NULL) AS num_outside,
    count(*) FILTER (places = 1) AS num_one_country,
    count(*) FILTER (places > 1) AS num_many_countries
FROM (SELECT DISTINCT wiki, page FROM revision_history WHERE ns = 0)
LEFT JOIN (SELECT wiki, page, count(*) AS tags FROM article_geotags GROUP BY ALL) USING (wiki, page)
LEFT JOIN article_geotag_primary USING (wiki, page)
LEFT JOIN (SELECT wiki, page, count(*) places FROM article_country GROUP BY ALL) USING (wiki, page)
GROUP BY wiki
