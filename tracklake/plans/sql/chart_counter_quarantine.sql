-- Chart counters present as text but unreadable as numbers.
SELECT capture_id, dt, pos, field, raw_value FROM (
  SELECT capture_id, dt, pos, 'playcount' AS field, playcount AS raw_value FROM chart_tracks
  UNION ALL SELECT capture_id, dt, pos, 'listeners', listeners FROM chart_tracks
  UNION ALL SELECT capture_id, dt, pos, 'duration', duration FROM chart_tracks)
WHERE raw_value IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(raw_value, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS BIGINT) IS NULL
