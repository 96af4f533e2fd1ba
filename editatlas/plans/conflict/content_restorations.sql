-- uses: ordered_revisions
SELECT wiki, page, revision, lag(revision) OVER versions AS restored_revision,
    number - lag(number) OVER versions - 1 AS num_undone,
    (epoch_us(ts) - epoch_us(lag(next_ts) OVER versions)) // 1000000 AS seconds_to_restore
FROM ordered_revisions WHERE content IS NOT NULL
WINDOW versions AS (PARTITION BY wiki, page, content ORDER BY number)
QUALIFY num_undone > 0
