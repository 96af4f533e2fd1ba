-- uses: country_anon_edits, country_code_fix
WITH sums AS (
    SELECT wiki, country_gid, iso_a2, sum(num_revisions)::BIGINT AS num_located,
        CASE WHEN iso_a2 != '-99' THEN sum(if(editor_iso2 = iso_a2, num_revisions, 0))::BIGINT
        END AS num_local
    FROM country_anon_edits JOIN country_code_fix ON gid = country_gid
    WHERE editor_iso2 IS NOT NULL GROUP BY wiki, country_gid, iso_a2
)
SELECT *, num_local / num_located AS share_local FROM sums
