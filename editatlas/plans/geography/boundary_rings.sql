-- Every ring of every usable shape; ring 1 of a part is its outline.
WITH features AS (
    SELECT 'countries' AS layer, gid, geojson FROM countries
    UNION ALL SELECT 'provinces', gid, geojson FROM provinces
    UNION ALL SELECT layer, gid, geojson FROM hexbins
), shapes AS (
    SELECT layer, gid, CASE json_extract_string(document, '$.type')
        WHEN 'Polygon' THEN [try_cast(json_extract(document, '$.coordinates') AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(json_extract(document, '$.coordinates') AS DOUBLE[][][][])
        END AS parts
    FROM (SELECT *, try_cast(geojson AS JSON) AS document FROM features)
), polygons AS (
    SELECT layer, gid, generate_subscripts(parts, 1) AS part, unnest(parts) AS rings FROM shapes
), rings AS (
    SELECT layer, gid, part, generate_subscripts(rings, 1) AS ring, unnest(rings) AS positions
    FROM polygons
)
SELECT * FROM rings
QUALIFY bool_and(len(positions) >= 4 AND positions[1] = positions[-1])
    OVER (PARTITION BY layer, gid)
