-- uses: revert_events, editor_edit_counts
SELECT e.wiki, e.page, reverter, reverted, count(*) AS num_reverts,
    a.num_edits AS reverter_edits, b.num_edits AS reverted_edits
FROM revert_events e
JOIN editor_edit_counts a ON a.wiki = e.wiki AND a.page = e.page AND a.editor = reverter
JOIN editor_edit_counts b ON b.wiki = e.wiki AND b.page = e.page AND b.editor = reverted
GROUP BY ALL
