-- uses: country_code_fix, boundary_rings
WITH features AS (
    SELECT 'countries' AS layer, * FROM country_code_fix
    UNION ALL BY NAME SELECT 'provinces' AS layer, gid, name FROM provinces
    UNION ALL BY NAME SELECT layer, gid FROM hexbins
), sizes AS (
    SELECT layer, gid, count(DISTINCT part)::INT AS num_parts,
        count(DISTINCT (part, ring))::INT AS num_rings, count(*)::INT AS num_points,
        min(p[1]) AS min_lon, min(p[2]) AS min_lat, max(p[1]) AS max_lon, max(p[2]) AS max_lat
    FROM (SELECT layer, gid, part, ring, unnest(positions) AS p FROM boundary_rings)
    GROUP BY layer, gid
)
SELECT * FROM features LEFT JOIN sizes USING (layer, gid)
