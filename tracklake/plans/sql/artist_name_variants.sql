-- Artist ids seen under two or more exact spellings.
SELECT artists[1].id AS artist_id, count(DISTINCT artists[1].name) AS name_count,
       list_sort(list_distinct(list(artists[1].name))) AS names, count(*) AS "rows"
FROM catalog_tracks WHERE artists[1].id IS NOT NULL
GROUP BY artists[1].id HAVING count(DISTINCT artists[1].name) >= 2
