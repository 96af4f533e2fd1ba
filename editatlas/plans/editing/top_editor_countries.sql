-- uses: country_anon_edits
WITH sums AS (
    SELECT country_gid, editor_iso2, sum(num_revisions)::BIGINT AS num_revisions
    FROM country_anon_edits WHERE editor_iso2 IS NOT NULL GROUP BY ALL
)
SELECT country_gid,
    row_number() OVER (PARTITION BY country_gid ORDER BY num_revisions DESC, editor_iso2)::INT rank,
    editor_iso2, num_revisions,
    num_revisions / sum(num_revisions) OVER (PARTITION BY country_gid) AS share
FROM sums QUALIFY rank <= 5
