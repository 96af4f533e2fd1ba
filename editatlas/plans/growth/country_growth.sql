-- uses: page_years, article_country
SELECT gid, year, count(*) FILTER (is_first_year) AS new_articles, count(*) AS total_articles,
    count(DISTINCT wiki) AS num_wikis,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_of_world
FROM page_years JOIN article_country USING (wiki, page) GROUP BY gid, year
