-- Chart entries with the popularity of the newest catalog record of their song from before the entry.
WITH known AS (
  SELECT lower(trim(name, ' ')) AS track_key, lower(trim(artists[1].name, ' ')) AS artist_key, fetched_at,
         max(popularity) AS popularity
  FROM catalog_tracks GROUP BY ALL)
SELECT c.capture_id, c.dt, c.pos, c.name AS track_name, c.artist.name AS artist_name,
       k.fetched_at AS catalog_fetched_at, k.popularity
FROM chart_tracks c ASOF LEFT JOIN known k
  ON lower(trim(c.name, ' ')) = k.track_key AND lower(trim(c.artist.name, ' ')) = k.artist_key
 AND c.fetched_at > k.fetched_at
