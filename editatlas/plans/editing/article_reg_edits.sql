-- uses: distinct_revisions
SELECT wiki, page, contributor, count(*) AS num_revisions
FROM distinct_revisions WHERE ns = 0 AND contributor IS NOT NULL GROUP BY ALL
