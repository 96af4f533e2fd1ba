-- uses: article_revisions
SELECT wiki, page, revision, iso2, ts FROM article_revisions WHERE contributor IS NULL
