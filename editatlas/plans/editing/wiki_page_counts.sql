-- uses: wiki_stats
SELECT wiki, num_pages, num_articles FROM wiki_stats
