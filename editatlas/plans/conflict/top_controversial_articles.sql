-- uses: page_scores
SELECT wiki, row_number() OVER (PARTITION BY wiki ORDER BY controversy_score DESC, page)::INT rank,
    page, title, controversy_score, num_revisions
FROM page_scores LEFT JOIN (SELECT DISTINCT * FROM wiki_pages) USING (wiki, page)
WHERE coalesce(ns, last_ns) = 0 AND controversy_score > 0 QUALIFY rank <= 10
