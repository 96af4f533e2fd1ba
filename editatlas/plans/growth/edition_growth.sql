-- uses: page_years, article_geotag_primary
SELECT wiki, year, count(*) FILTER (is_first_year) AS new_pages, count(*) AS total_pages,
    count(ns) FILTER (is_first_year) AS new_articles, count(ns) AS total_articles,
    count(id) FILTER (is_first_year) AS new_geotagged, count(id) AS total_geotagged
FROM page_years
LEFT JOIN (SELECT DISTINCT wiki, page, ns FROM revision_history WHERE ns = 0) USING (wiki, page)
LEFT JOIN article_geotag_primary USING (wiki, page)
GROUP BY wiki, year
