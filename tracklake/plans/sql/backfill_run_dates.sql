-- Rows per layer, table and run date of a lake made from all pages, those collected later included.
WITH
chart_pages AS (
  SELECT * FROM chart_responses
  UNION ALL BY NAME SELECT * EXCLUDE (feed) FROM backfill_pages WHERE feed = 'chart'),
catalog_pages AS (
  SELECT * FROM catalog_responses
  UNION ALL BY NAME SELECT * EXCLUDE (feed) FROM backfill_pages WHERE feed = 'catalog'),
{layers},
dc AS (SELECT DISTINCT dt FROM chart_pages),
dk AS (SELECT DISTINCT dt FROM catalog_pages),
sizes AS (
  SELECT unnest(['raw', 'formatted']) AS layer, 'top_tracks' AS table_name, dt, n FROM dc LEFT JOIN rc USING (dt)
  UNION ALL SELECT unnest(['raw', 'formatted']), 'track_lists', dt, n FROM dk LEFT JOIN rk USING (dt)
  UNION ALL SELECT unnest(['usage', 'index']), 'artist_track_count_metrics', dt, n FROM dk LEFT JOIN art USING (dt)
  UNION ALL SELECT unnest(['usage', 'index']), 'hot_tracks', dt, n FROM dc JOIN dk USING (dt) LEFT JOIN hot USING (dt))
SELECT layer, table_name, dt, coalesce(n, 0) AS row_count, dt IN (SELECT dt FROM backfill_pages) AS rebuilt FROM sizes
