-- Each revision record once.
SELECT DISTINCT *, coalesce(contributor::VARCHAR, ip, '') AS editor, year(ts)::INT AS year
FROM revision_history
