-- Each revision with its place in its page's history and what stands before and after it.
-- uses: distinct_revisions
WITH neighbours AS (
    SELECT *, nullif(sha1, '') AS content, row_number() OVER history AS number,
        lag(nullif(sha1, '')) OVER history AS parent, lead(nullif(sha1, '')) OVER history AS child,
        lead(ts) OVER history AS next_ts
    FROM distinct_revisions WINDOW history AS (PARTITION BY wiki, page ORDER BY pos, revision)
)
SELECT *, coalesce(parent = child AND content != parent, false) AS undone FROM neighbours
