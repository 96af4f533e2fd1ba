SELECT DISTINCT wiki, gt_id AS id, gt_page_id AS page, gt_primary AS is_primary,
    COLUMNS('^gt_(lat|lon|dim|type|name|country|region)$') AS "\1"
FROM geo_tags t
WHERE gt_globe = 'earth' AND EXISTS (
    SELECT 1 FROM revision_history r WHERE r.wiki = t.wiki AND r.page = t.gt_page_id AND r.ns = 0)
