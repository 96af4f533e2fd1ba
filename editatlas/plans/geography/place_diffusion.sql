-- uses: cross_wiki_places
WITH covered AS (
    SELECT wiki, min(ts) AS own, min(min(ts)) OVER (PARTITION BY place_wiki, place_page) AS earliest
    FROM cross_wiki_places JOIN revision_history USING (wiki, page)
    WHERE num_wikis > 1 GROUP BY wiki, place_wiki, place_page
)
SELECT wiki, count(*) AS shared_places, count(*) FILTER (own = earliest) AS covered_first,
    avg(floor(epoch(own - earliest))) / 86400 AS mean_lag_days
FROM covered GROUP BY wiki
