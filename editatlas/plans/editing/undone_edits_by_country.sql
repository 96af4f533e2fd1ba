-- uses: ordered_revisions, address_countries
SELECT wiki, iso2, count(*) AS num_revisions, count(*) FILTER (undone) AS num_undone,
    avg(undone::INT) AS share_undone
FROM ordered_revisions LEFT JOIN address_countries USING (ip)
WHERE ns = 0 AND contributor IS NULL GROUP BY wiki, iso2
