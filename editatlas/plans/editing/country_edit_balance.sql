-- uses: article_anon_revisions, article_country, country_code_fix
WITH flows AS (
    SELECT DISTINCT wiki, page, revision, iso2 AS origin, iso_a2 AS target
    FROM article_anon_revisions
    JOIN article_country USING (wiki, page) JOIN country_code_fix USING (gid)
    WHERE iso2 IS NOT NULL AND iso_a2 != '-99'
), sums AS (
    SELECT iso2, count(*) FILTER (origin = target) AS domestic,
        count(*) FILTER (iso2 != target) AS outgoing, count(*) FILTER (iso2 != origin) AS incoming
    FROM (SELECT *, unnest(list_distinct([origin, target])) AS iso2 FROM flows) GROUP BY iso2
)
SELECT *, outgoing - incoming AS balance FROM sums
