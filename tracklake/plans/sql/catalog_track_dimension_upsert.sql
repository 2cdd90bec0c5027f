-- One row per track id: values of its newest capture (ties broken by the values, greatest
-- first, NULL lowest), first and last date, and the number of captures holding it.
WITH rows AS (
  SELECT id AS track_id, dt, fetched_at, capture_id, name AS track_name, popularity, artists[1].id AS artist_id
  FROM catalog_tracks WHERE id IS NOT NULL),
newest AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY dt DESC, fetched_at DESC, capture_id DESC,
          track_name DESC NULLS LAST, popularity DESC NULLS LAST, artist_id DESC NULLS LAST) = 1),
spans AS (
  SELECT track_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT capture_id) AS captures
  FROM rows GROUP BY track_id)
SELECT n.track_id, n.track_name, n.popularity, n.artist_id, s.first_dt, s.last_dt, s.captures
FROM newest n JOIN spans s USING (track_id)
