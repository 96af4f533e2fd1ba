-- uses: edition_list_load, distinct_revisions
SELECT wiki, code, total_pages AS listed_pages, edits AS listed_edits,
    count(DISTINCT page) AS num_pages, count(revision) AS num_revisions,
    count(revision) / nullif(edits, 0) AS share_loaded
FROM edition_list_load FULL JOIN distinct_revisions USING (wiki)
GROUP BY wiki, code, total_pages, edits
