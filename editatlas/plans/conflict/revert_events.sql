-- uses: ordered_revisions
SELECT wiki, page, revision, editor AS reverter, lag(editor) OVER siblings AS reverted,
    lag(revision) OVER siblings AS reverted_revision
FROM ordered_revisions WHERE parent IS NOT NULL
WINDOW siblings AS (PARTITION BY wiki, page, parent ORDER BY number)
QUALIFY reverted IS NOT NULL
