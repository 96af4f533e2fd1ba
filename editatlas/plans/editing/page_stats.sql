-- uses: distinct_revisions
SELECT wiki, ns, page, min(ts) AS created_at, count(*) AS num_revisions
FROM distinct_revisions GROUP BY wiki, ns, page
