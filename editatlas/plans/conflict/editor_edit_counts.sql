-- uses: distinct_revisions
SELECT wiki, page, editor, count(*) AS num_edits FROM distinct_revisions GROUP BY ALL
