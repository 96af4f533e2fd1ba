-- uses: distinct_revisions, address_countries
WITH edits AS (
    SELECT wiki, page, contributor, CASE WHEN contributor IS NULL THEN iso2 END AS iso2,
        dump_date = (SELECT max(dump_date) FROM revision_history) AS is_new
    FROM distinct_revisions LEFT JOIN address_countries USING (ip) WHERE ns = 0
)
SELECT wiki, page, contributor, iso2, count(*) AS num_revisions,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept'
    END AS action
FROM edits GROUP BY wiki, page, contributor, iso2
