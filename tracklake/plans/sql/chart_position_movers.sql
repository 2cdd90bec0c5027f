-- Key pairs present on a chart date and the previous chart date, with the move.
{snapshots}
, pos AS (SELECT dt, track_key, artist_key, min(pos) + 1 AS position FROM chart
          WHERE track_key IS NOT NULL AND artist_key IS NOT NULL GROUP BY ALL),
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM chart))
SELECT p.dt, p.track_key, p.artist_key, p.position, d.prev_dt, q.position AS prev_position,
       q.position - p.position AS change
FROM pos p JOIN days d USING (dt)
JOIN pos q ON q.dt = d.prev_dt AND q.track_key = p.track_key AND q.artist_key = p.artist_key
