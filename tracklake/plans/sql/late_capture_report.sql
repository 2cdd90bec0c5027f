-- Captures first written on a UTC day after their run date.
WITH firsts AS (
  SELECT 'chart_tracks' AS table_name, capture_id, dt, min(fetched_at) AS fetched_at FROM chart_tracks GROUP BY ALL
  UNION ALL
  SELECT 'catalog_tracks', capture_id, dt, min(fetched_at) FROM catalog_tracks GROUP BY ALL)
SELECT table_name, capture_id, dt, fetched_at,
       CAST(date_diff('day', strptime(dt, '%Y%m%d')::DATE, CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS days_late
FROM firsts
WHERE CAST(timezone('UTC', fetched_at) AS DATE) > strptime(dt, '%Y%m%d')::DATE
