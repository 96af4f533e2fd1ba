-- uses: article_distances
SELECT wiki, page, count(*) - 1 AS num_nearby,
    count(*) FILTER (other_wiki = wiki) - 1 AS num_same_wiki,
    count(DISTINCT other_wiki) - 1 AS num_other_wikis
FROM article_distances WHERE km <= 1 GROUP BY wiki, page
