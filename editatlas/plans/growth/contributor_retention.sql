-- uses: distinct_revisions
WITH active AS (
    SELECT DISTINCT wiki, contributor, year,
        min(year) OVER (PARTITION BY wiki, contributor) AS cohort_year
    FROM distinct_revisions WHERE ns = 0 AND contributor IS NOT NULL
), cohorts AS (
    SELECT wiki, cohort_year, count(DISTINCT contributor) AS cohort_size FROM active GROUP BY ALL
)
SELECT wiki, cohort_year, year, cohort_size, count(*) AS num_active,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (wiki, cohort_year) GROUP BY wiki, cohort_year, year, cohort_size
