-- uses: distinct_revisions
SELECT wiki, page, revision, editor FROM distinct_revisions
