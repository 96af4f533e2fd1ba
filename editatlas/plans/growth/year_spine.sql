-- uses: page_years
SELECT DISTINCT year FROM page_years
