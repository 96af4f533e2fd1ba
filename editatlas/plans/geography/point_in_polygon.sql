-- uses: tag_features
SELECT wiki, id, gid FROM tag_features WHERE layer = 'countries'
