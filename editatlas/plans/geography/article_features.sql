-- Each article with the features of all layers that contain its primary tag.
-- uses: article_geotag_primary, tag_features
SELECT wiki, page, layer, gid FROM article_geotag_primary JOIN tag_features USING (wiki, id)
