-- Great-circle kilometres between articles of nearly equal latitude, each also with itself.
-- uses: article_geotag_primary
WITH points AS (
    SELECT wiki, page, radians(lat::DOUBLE) AS phi, radians(lon::DOUBLE) AS theta
    FROM article_geotag_primary WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT a.wiki, a.page, b.wiki AS other_wiki, b.page AS other_page,
    2 * 6371 * asin(least(1, sqrt(pow(sin((a.phi - b.phi) / 2), 2)
        + cos(a.phi) * cos(b.phi) * pow(sin((a.theta - b.theta) / 2), 2)))) AS km
FROM points a JOIN points b ON b.phi >= a.phi - 0.001 AND b.phi <= a.phi + 0.001
