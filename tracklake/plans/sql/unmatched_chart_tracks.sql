-- Chart rows of dates with both feeds that found no catalog partner.
{snapshots}
SELECT c.dt, c.pos, c.name AS track_name, c.artist.name AS artist_name,
       CASE WHEN c.track_key IS NULL OR c.artist_key IS NULL THEN 'null_key' ELSE 'no_partner' END AS reason
FROM chart c
WHERE c.dt IN (SELECT dt FROM catalog)
  AND NOT EXISTS (SELECT 1 FROM catalog k WHERE k.dt = c.dt AND k.track_key = c.track_key
                                            AND k.artist_key = c.artist_key)
