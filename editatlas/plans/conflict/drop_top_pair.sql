-- uses: mutual_revert_pairs
SELECT * EXCLUDE (num_editors, dropped) FROM mutual_revert_pairs WHERE NOT dropped
