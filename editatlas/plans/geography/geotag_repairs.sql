-- uses: article_geotag_primary, tag_variants, point_features, country_code_fix
SELECT wiki, page, id, iso_a2 AS declared, arg_min(repair, rank) AS repair,
    arg_min(lat, rank) AS lat, arg_min(lon, rank) AS lon
FROM (SELECT wiki, page, id, country FROM article_geotag_primary)
JOIN tag_variants USING (wiki, id) JOIN point_features USING (lat, lon)
JOIN country_code_fix USING (gid)
WHERE layer = 'countries' AND iso_a2 != '-99' AND iso_a2 = translate(
    trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY wiki, page, id, iso_a2 HAVING min(rank) > 0
