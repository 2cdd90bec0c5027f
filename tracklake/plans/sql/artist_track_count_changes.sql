-- Day-over-day change of each exact artist group's distinct track count.
{snapshots}
, counts AS (
  SELECT first_artist_id AS artist_id, first_artist_name AS artist_name, dt, count(DISTINCT id) AS track_count
  FROM catalog GROUP BY ALL)
SELECT artist_id, artist_name, dt, track_count,
       lag(dt) OVER w AS prev_dt, lag(track_count) OVER w AS prev_track_count,
       track_count - lag(track_count) OVER w AS change
FROM counts WINDOW w AS (PARTITION BY artist_id, artist_name ORDER BY dt)
