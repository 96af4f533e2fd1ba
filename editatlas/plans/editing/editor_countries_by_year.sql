-- uses: article_anon_revisions
WITH counts AS (
    SELECT wiki, year(ts)::INT AS year, iso2, count(*) AS num_revisions,
        count(DISTINCT page) AS num_articles
    FROM article_anon_revisions WHERE iso2 IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, num_revisions / sum(num_revisions) OVER (PARTITION BY wiki, year) AS share FROM counts
)
SELECT s.*, (
    SELECT max(if(p.iso2 = s.iso2, p.share, 0)) FROM shares p
    WHERE p.wiki = s.wiki AND p.year = s.year - 1) AS prev_share
FROM shares s
