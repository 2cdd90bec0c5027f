-- Per date and normalised artist: plays, listeners, entries, best position.
{snapshots}
SELECT dt, artist_key, sum(plays) AS plays, sum(lst) AS listeners, count(*) AS entries,
       min(pos) + 1 AS best_position
FROM chart GROUP BY dt, artist_key
