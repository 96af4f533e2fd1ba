-- uses: article_revisions, article_geotag_primary, article_country, page_scores
WITH activity AS (
    SELECT wiki, page, min(ts) AS created_at, max(ts) AS last_edited_at, count(*) AS num_revisions,
        count(*) FILTER (contributor IS NULL) AS num_anon_revisions,
        count(DISTINCT contributor) AS num_contributors, count(DISTINCT iso2) num_editor_countries
    FROM article_revisions GROUP BY wiki, page
), places AS (
    SELECT wiki, page, string_agg(gid, ',' ORDER BY gid) AS gids FROM article_country GROUP BY ALL
)
SELECT wiki, page, title, is_redirect, activity.* EXCLUDE (wiki, page), lat, lon,
    coalesce(gids, '') AS country_gids, controversy_score
FROM activity JOIN page_scores USING (wiki, page)
LEFT JOIN (SELECT DISTINCT *, redirect IS NOT NULL AS is_redirect FROM wiki_pages)
    USING (wiki, page)
LEFT JOIN article_geotag_primary USING (wiki, page) LEFT JOIN places USING (wiki, page)
