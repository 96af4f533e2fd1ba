-- uses: article_anon_revisions
SELECT wiki, page, iso2, count(*) AS num_revisions FROM article_anon_revisions GROUP BY ALL
