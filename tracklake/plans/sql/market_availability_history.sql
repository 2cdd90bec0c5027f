-- Periods in which the markets of each catalog track stayed the same, with what changed at their start.
WITH
captures AS (SELECT dt, capture_id, max(fetched_at) AS written FROM catalog_tracks GROUP BY dt, capture_id),
newest AS (
  SELECT dt, capture_id FROM captures
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY written DESC, capture_id DESC) = 1),
observed AS (
  SELECT dt, id, list_sort(list_distinct(flatten(list(available_markets)))) AS markets
  FROM catalog_tracks JOIN newest USING (dt, capture_id)
  WHERE id IS NOT NULL AND available_markets IS NOT NULL GROUP BY dt, id),
compared AS (
  SELECT *, lag(markets) OVER (PARTITION BY id ORDER BY dt) AS earlier FROM observed),
changed AS (SELECT * FROM compared WHERE markets IS DISTINCT FROM earlier)
SELECT id AS track_id, dt AS valid_from, lead(dt) OVER (PARTITION BY id ORDER BY dt) AS valid_to, markets,
       list_filter(markets, lambda x: NOT list_contains(coalesce(earlier, []), x)) AS added,
       list_filter(coalesce(earlier, []), lambda x: NOT list_contains(markets, x)) AS removed
FROM changed
