-- uses: page_scores
SELECT wiki, page, num_revisions, controversy_score FROM page_scores
