-- Rows written per layer, table and run date by the daily refresh of the captured pages.
WITH
chart_pages AS (SELECT * FROM chart_responses),
catalog_pages AS (SELECT * FROM catalog_responses),
{layers}
SELECT 'raw' AS layer, 'top_tracks' AS table_name, dt, n AS row_count FROM rc
UNION ALL SELECT 'formatted', 'top_tracks', dt, n FROM rc
UNION ALL SELECT 'raw', 'track_lists', dt, n FROM rk
UNION ALL SELECT 'formatted', 'track_lists', dt, n FROM rk
UNION ALL SELECT 'usage', 'artist_track_count_metrics', dt, n FROM art
UNION ALL SELECT 'index', 'artist_track_count_metrics', dt, n FROM art
UNION ALL SELECT 'usage', 'hot_tracks', dt, n FROM hot
UNION ALL SELECT 'index', 'hot_tracks', dt, n FROM hot
