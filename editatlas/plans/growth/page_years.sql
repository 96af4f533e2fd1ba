WITH created AS (
    SELECT wiki, page, year(min(ts)) AS first_year FROM revision_history GROUP BY wiki, page
), years AS (
    SELECT *, unnest(range(first_year, (SELECT max(first_year) + 1 FROM created)))::INT AS year
    FROM created
)
SELECT year, wiki, page, year = first_year AS is_first_year FROM years
