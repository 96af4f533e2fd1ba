-- uses: article_features, boundary_edges
WITH RECURSIVE placed AS (
    SELECT wiki, page, layer, gid FROM article_features JOIN hexbins USING (layer, gid)
), corners AS (
    SELECT DISTINCT wiki, layer, gid, x1, y1
    FROM placed JOIN boundary_edges USING (layer, gid) WHERE ring = 1
), neighbours AS (
    SELECT wiki, layer, a.gid, b.gid AS other
    FROM corners a JOIN corners b USING (wiki, layer, x1, y1) GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    SELECT wiki, layer, gid, gid AS start FROM placed
    UNION SELECT wiki, layer, other, start FROM reached JOIN neighbours USING (wiki, layer, gid)
)
SELECT wiki, layer, region_gid, count(DISTINCT gid) AS num_hexagons,
    count(DISTINCT page) AS num_articles
FROM placed
JOIN (SELECT wiki, layer, gid, min(start) AS region_gid FROM reached GROUP BY ALL)
    USING (wiki, layer, gid)
GROUP BY ALL
