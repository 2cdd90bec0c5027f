-- Catalog rows of dates with both feeds that no chart row matched.
{snapshots}
SELECT k.dt, k.id AS track_id, k.name AS track_name, k.first_artist_name AS artist_name,
       CASE WHEN k.track_key IS NULL OR k.artist_key IS NULL THEN 'null_key' ELSE 'no_partner' END AS reason
FROM catalog k
WHERE k.dt IN (SELECT dt FROM chart)
  AND NOT EXISTS (SELECT 1 FROM chart c WHERE c.dt = k.dt AND c.track_key = k.track_key
                                          AND c.artist_key = k.artist_key)
