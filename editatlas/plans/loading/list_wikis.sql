SELECT wiki AS name, row_number() OVER (ORDER BY wiki)::INT AS sort_order,
    wiki IN (SELECT wiki FROM revision_history) AS in_records,
    wiki IN (SELECT wiki FROM history_xml) AS in_xml,
    wiki IN (SELECT wiki FROM revision_csv) AS in_csv
FROM (
    SELECT wiki FROM revision_history
    UNION SELECT wiki FROM history_xml UNION SELECT wiki FROM revision_csv
)
WHERE suffix(wiki, 'wiki')
