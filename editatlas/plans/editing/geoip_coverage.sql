-- uses: distinct_revisions, address_bits, address_countries
SELECT wiki, year, count(contributor) AS num_registered,
    count(*) FILTER (contributor IS NULL AND coalesce(ip, '') = '') AS num_hidden,
    count(*) FILTER (contributor IS NULL AND ip != '' AND bits IS NULL) AS num_malformed,
    count(bits) FILTER (contributor IS NULL AND iso2 IS NULL) AS num_unlocated,
    count(iso2) FILTER (contributor IS NULL) AS num_located,
    avg((iso2 IS NOT NULL)::INT) FILTER (contributor IS NULL) AS share_located
FROM distinct_revisions LEFT JOIN address_countries USING (ip) LEFT JOIN address_bits ON text = ip
WHERE ns = 0 GROUP BY wiki, year
