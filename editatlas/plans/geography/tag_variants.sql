-- Each earth tag's point as given (rank 0) and with each usual slip undone.
SELECT DISTINCT wiki, gt_id AS id, unnest(range(5)) AS rank,
    unnest(['none', 'swap', 'negate_lon', 'negate_lat', 'negate_both']) AS repair,
    unnest([gt_lat, gt_lon, gt_lat, -gt_lat, -gt_lat]) AS lat,
    unnest([gt_lon, gt_lat, -gt_lon, gt_lon, -gt_lon]) AS lon
FROM geo_tags WHERE gt_globe = 'earth' AND gt_lat IS NOT NULL AND gt_lon IS NOT NULL
