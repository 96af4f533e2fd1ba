-- uses: article_anon_revisions, article_geotag_primary, boundary_edges, country_code_fix
WITH rings AS (
    SELECT gid, part, ring, sum(x1 * y2 - x2 * y1) AS twice,
        abs(twice) * if(ring = 1, 1, -1) AS mass,
        sum((x1 + x2) * (x1 * y2 - x2 * y1)) / (3 * twice) AS x,
        sum((y1 + y2) * (x1 * y2 - x2 * y1)) / (3 * twice) AS y
    FROM boundary_edges WHERE layer = 'countries' GROUP BY gid, part, ring HAVING twice != 0
), homes AS (
    SELECT iso_a2 AS iso2, sum(mass * x) / sum(mass) AS east, sum(mass * y) / sum(mass) AS north
    FROM rings JOIN country_code_fix USING (gid) GROUP BY iso_a2, gid, part HAVING sum(mass) > 0
    QUALIFY row_number() OVER (PARTITION BY iso_a2 ORDER BY sum(mass) DESC, gid, part) = 1
), distances AS (
    SELECT wiki, year(ts)::INT AS year, 12742 * asin(sqrt(least(1,
        sin(radians(lat::DOUBLE - north) / 2) ** 2
        + cos(radians(lat)) * cos(radians(north)) * sin(radians(lon::DOUBLE - east) / 2) ** 2))) km
    FROM article_anon_revisions JOIN article_geotag_primary USING (wiki, page)
    JOIN homes USING (iso2) WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT wiki, year, count(*) AS num_revisions, avg(km) AS mean_km,
    list_sort(list(km))[(count(*) + 1) // 2] AS median_km,
    list_sort(list(km))[(9 * count(*) + 9) // 10] AS p90_km
FROM distances GROUP BY wiki, year
