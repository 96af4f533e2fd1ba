-- uses: article_province
WITH cells AS (
    SELECT wiki, gid, count(page) AS n
    FROM (SELECT DISTINCT wiki FROM article_province)
    JOIN (SELECT DISTINCT gid FROM article_province) ON true
    LEFT JOIN article_province USING (wiki, gid) GROUP BY wiki, gid
)
SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) FILTER (a.n * b.n > 0) AS shared_provinces,
    count(*) FILTER (a.n * b.n > 0) / count(*) FILTER (a.n + b.n > 0) AS jaccard,
    sum(a.n * b.n) / sqrt(sum(a.n * a.n) * sum(b.n * b.n)) AS cosine
FROM cells a JOIN cells b ON a.gid = b.gid AND a.wiki < b.wiki GROUP BY a.wiki, b.wiki
