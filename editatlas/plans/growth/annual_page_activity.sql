-- uses: page_years, distinct_revisions
SELECT wiki, page, y.year, count(*) FILTER (r.year = y.year) AS num_revisions,
    count(*) FILTER (r.year = y.year AND contributor IS NULL) AS num_anon_revisions,
    count(DISTINCT contributor) FILTER (r.year = y.year) AS num_contributors,
    count(*) AS total_revisions, y.year - max(r.year) AS years_idle
FROM page_years y JOIN distinct_revisions r USING (wiki, page)
WHERE r.year <= y.year GROUP BY wiki, page, y.year
