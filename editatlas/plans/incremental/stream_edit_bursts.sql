-- uses: distinct_revisions
WITH pauses AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY wiki, page ORDER BY ts) AS pause
    FROM distinct_revisions WHERE ns = 0
), runs AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY wiki, page ORDER BY ts) AS run
    FROM pauses
)
SELECT wiki, page, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS num_revisions,
    count(DISTINCT editor) AS num_editors
FROM runs GROUP BY wiki, page, run HAVING num_revisions >= 5 AND num_editors >= 2
