-- Each of those points with the features of all layers that strictly contain it, by crossings.
-- uses: tag_variants, boundary_edges
WITH points AS (
    SELECT DISTINCT lat, lon, lon::DOUBLE AS x, lat::DOUBLE AS y FROM tag_variants
), met AS (
    SELECT *, (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1) AS side
    FROM points JOIN boundary_edges ON y >= south AND y <= north
), rings AS (
    SELECT lat, lon, layer, gid, part, ring,
        bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches,
        count(*) FILTER (y < north AND side * (y2 - y1) > 0) % 2 = 1 AS inside
    FROM met GROUP BY lat, lon, layer, gid, part, ring
)
SELECT DISTINCT lat, lon, layer, gid FROM rings GROUP BY lat, lon, layer, gid, part
HAVING min(ring) = 1 AND bool_and(NOT touches AND inside = (ring = 1))
