-- Markets of each charted song: its tracks' newest observations up to the chart's date, taken together.
{snapshots},
songs AS (SELECT DISTINCT dt, track_key, artist_key FROM chart WHERE track_key IS NOT NULL AND artist_key IS NOT NULL),
tracks AS (
  SELECT DISTINCT lower(trim(name, ' ')) AS track_key, lower(trim(artists[1].name, ' ')) AS artist_key, id
  FROM catalog_tracks WHERE id IS NOT NULL),
observed AS (
  SELECT id, dt, flatten(list(available_markets)) AS markets
  FROM catalog WHERE id IS NOT NULL AND available_markets IS NOT NULL GROUP BY id, dt),
asked AS (SELECT s.*, t.id FROM songs s JOIN tracks t USING (track_key, artist_key)),
offered AS (SELECT a.*, o.markets FROM asked a ASOF JOIN observed o ON a.id = o.id AND a.dt >= o.dt)
SELECT s.dt, s.track_key, s.artist_key, count(o.id) AS tracks,
       CASE WHEN count(o.id) > 0 THEN list_sort(list_distinct(flatten(list(o.markets)))) END AS markets
FROM songs s LEFT JOIN offered o USING (dt, track_key, artist_key)
GROUP BY s.dt, s.track_key, s.artist_key
