-- uses: article_distances
WITH RECURSIVE reached AS (
    SELECT wiki, page, {'wiki': wiki, 'page': page} AS start FROM article_distances
    UNION SELECT other_wiki, other_page, start
    FROM reached JOIN article_distances USING (wiki, page) WHERE km <= 0.1
)
SELECT wiki, page, place.wiki AS place_wiki, place.page AS place_page,
    count(*) OVER (PARTITION BY place) AS num_articles,
    count(DISTINCT wiki) OVER (PARTITION BY place) AS num_wikis
FROM (SELECT wiki, page, min(start) AS place FROM reached GROUP BY ALL)
