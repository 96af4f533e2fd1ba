-- uses: article_province
SELECT gid, name, country_name, coalesce(sum(n), 0)::BIGINT AS num_articles,
    count(wiki) AS num_wikis, first(wiki ORDER BY n DESC, wiki) AS top_wiki,
    max(n) / sum(n) AS top_share
FROM provinces
LEFT JOIN (SELECT gid, wiki, count(*) AS n FROM article_province GROUP BY ALL) USING (gid)
GROUP BY gid, name, country_name
