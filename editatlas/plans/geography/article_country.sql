-- uses: article_features
SELECT wiki, page, gid FROM article_features WHERE layer = 'countries'
