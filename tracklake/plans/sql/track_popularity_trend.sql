-- Each track's popularity per date and the change since its previous date.
{snapshots}
, per_day AS (SELECT id AS track_id, dt, max(popularity) AS popularity FROM catalog
              WHERE id IS NOT NULL GROUP BY id, dt)
SELECT track_id, dt, popularity, lag(dt) OVER w AS prev_dt, lag(popularity) OVER w AS prev_popularity,
       popularity - lag(popularity) OVER w AS change
FROM per_day WINDOW w AS (PARTITION BY track_id ORDER BY dt)
