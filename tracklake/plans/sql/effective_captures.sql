-- Per landed table and date: the capture that counts and what it superseded.
WITH caps AS (
  SELECT 'chart_tracks' AS table_name, dt, capture_id, max(fetched_at) AS last_at, count(*) AS n
  FROM chart_tracks GROUP BY dt, capture_id
  UNION ALL
  SELECT 'catalog_tracks', dt, capture_id, max(fetched_at), count(*)
  FROM catalog_tracks GROUP BY dt, capture_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, dt ORDER BY last_at DESC, capture_id DESC) AS r,
         count(*) OVER (PARTITION BY table_name, dt) AS captures,
         sum(n) OVER (PARTITION BY table_name, dt) AS all_rows
  FROM caps)
SELECT table_name, dt, capture_id, last_at AS fetched_at, n AS "rows", captures,
       CAST(all_rows - n AS BIGINT) AS superseded_rows
FROM ranked WHERE r = 1
