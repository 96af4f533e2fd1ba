-- Each earth tag with the features of all layers that strictly contain it.
-- uses: tag_variants, point_features
SELECT wiki, id, layer, gid FROM tag_variants JOIN point_features USING (lat, lon) WHERE rank = 0
