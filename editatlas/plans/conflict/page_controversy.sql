-- uses: page_scores
SELECT wiki, coalesce(ns, last_ns) AS ns, page, coalesce(controversy_score, 0) AS controversy_score
FROM (SELECT DISTINCT wiki, page, ns FROM wiki_pages) FULL JOIN page_scores USING (wiki, page)
