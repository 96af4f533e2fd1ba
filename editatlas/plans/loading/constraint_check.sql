SELECT 'repeated_revision' AS rule, wiki, page, revision AS id, count(*) AS num_rows
FROM revision_history GROUP BY wiki, page, revision HAVING count(*) > 1
UNION ALL SELECT 'repeated_tag', wiki, any_value(gt_page_id), gt_id, count(*)
FROM geo_tags GROUP BY wiki, gt_id HAVING count(*) > 1
UNION ALL SELECT 'repeated_page', wiki, page, NULL, count(*)
FROM wiki_pages GROUP BY wiki, page HAVING count(*) > 1
UNION ALL SELECT 'revisions_without_page', wiki, page, NULL, count(*)
FROM revision_history ANTI JOIN wiki_pages USING (wiki, page) GROUP BY wiki, page
UNION ALL SELECT 'tags_without_page', wiki, page, NULL, count(*)
FROM (SELECT wiki, gt_page_id AS page FROM geo_tags) ANTI JOIN wiki_pages USING (wiki, page)
GROUP BY wiki, page
