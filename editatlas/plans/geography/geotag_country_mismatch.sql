-- uses: article_geotag_primary, article_country, country_code_fix
WITH claims AS (
    SELECT DISTINCT wiki, page, id, iso_a2, translate(trim(country, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS declared
    FROM article_geotag_primary
    JOIN article_country USING (wiki, page) JOIN country_code_fix USING (gid)
    WHERE iso_a2 != '-99'
)
SELECT wiki, page, id, declared, string_agg(iso_a2, ',' ORDER BY iso_a2) AS located
FROM claims WHERE declared != '' GROUP BY ALL HAVING bool_and(iso_a2 != declared)
