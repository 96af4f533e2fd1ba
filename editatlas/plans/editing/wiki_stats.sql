-- uses: article_geotag_primary, page_controversy
WITH counts AS (
    SELECT wiki, count(DISTINCT page) AS num_pages,
        count(DISTINCT if(ns = 0, page, NULL)) AS num_articles,
        (SELECT nullif(count(*), 0) FROM article_geotag_primary t WHERE t.wiki = r.wiki) AS tagged,
        (SELECT nullif(count(*), 0) FROM page_controversy s
            WHERE s.wiki = r.wiki AND s.ns = 0 AND controversy_score >= 1000) AS contested
    FROM revision_history r GROUP BY wiki
)
SELECT wiki, num_pages, num_articles,
    tagged AS num_gt_articles, tagged / nullif(num_articles, 0) AS share_gt_articles,
    contested AS num_controv_articles, contested / nullif(num_articles, 0) AS share_controv_articles
FROM counts
