-- uses: article_geotag_primary, article_country, boundary_edges
WITH offsets AS (
    SELECT wiki, page, gid, lon::DOUBLE - x1 AS x, lat::DOUBLE - y1 AS y, x2 - x1 dx, y2 - y1 dy
    FROM (FROM article_geotag_primary ANTI JOIN article_country USING (wiki, page))
    JOIN boundary_edges ON layer = 'countries' AND lat IS NOT NULL AND lon IS NOT NULL
), feet AS (
    SELECT *, if(dx = 0 AND dy = 0, 0,
        least(1, greatest(0, (x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
    FROM offsets
), distances AS (
    SELECT wiki, page, gid, min(sqrt(pow(x - t * dx, 2) + pow(y - t * dy, 2))) AS d
    FROM feet GROUP BY ALL
)
SELECT wiki, page, min(gid) AS gid, if(min(d) < 1e-9, 0, min(d)) AS distance
FROM (FROM distances QUALIFY d <= min(d) OVER (PARTITION BY wiki, page) + 1e-9)
GROUP BY wiki, page
