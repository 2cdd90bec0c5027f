-- Each chart key pair's life across run dates.
{snapshots}
SELECT track_key, artist_key, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT dt) AS days_on_chart, min(pos) + 1 AS best_position, sum(plays) AS total_playcount
FROM chart WHERE track_key IS NOT NULL AND artist_key IS NOT NULL
GROUP BY track_key, artist_key
