-- uses: article_country
WITH shares AS (
    SELECT wiki, gid, count(*) AS num_articles,
        count(*) / sum(count(*)) OVER (PARTITION BY wiki) AS share,
        sum(count(*)) OVER (PARTITION BY gid) / sum(count(*)) OVER () AS overall_share
    FROM article_country GROUP BY wiki, gid
)
SELECT *, share / overall_share AS focus FROM shares
