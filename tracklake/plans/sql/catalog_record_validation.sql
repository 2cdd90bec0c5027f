-- One row per catalog record and metric rule it breaks.
SELECT capture_id, dt, id AS track_id, rule FROM (
  SELECT capture_id, dt, id, 'missing_id' AS rule FROM catalog_tracks
    WHERE id IS NULL AND NOT coalesce(is_local, false)
  UNION ALL SELECT capture_id, dt, id, 'missing_name' FROM catalog_tracks WHERE name IS NULL
  UNION ALL SELECT capture_id, dt, id, 'no_artist' FROM catalog_tracks
    WHERE artists IS NULL OR len(artists) = 0 OR artists[1].id IS NULL
  UNION ALL SELECT capture_id, dt, id, 'missing_popularity' FROM catalog_tracks WHERE popularity IS NULL
  UNION ALL SELECT capture_id, dt, id, 'popularity_range' FROM catalog_tracks
    WHERE popularity < 0 OR popularity > 100)
