-- uses: mutual_revert_pairs
SELECT wiki, page, count(*) AS num_pairs, num_editors FROM mutual_revert_pairs GROUP BY ALL
