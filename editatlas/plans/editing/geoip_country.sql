-- uses: distinct_revisions, address_countries
SELECT wiki, ns, page, revision, contributor, iso2, ts
FROM distinct_revisions LEFT JOIN address_countries USING (ip)
