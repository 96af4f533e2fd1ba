-- uses: mutual_revert_pairs
SELECT wiki, page, editor_a, editor_b, num_reverts FROM mutual_revert_pairs
