-- Pages of both feeds that cannot yield records, with the reason.
WITH pages AS (
  SELECT 'chart' AS feed, *, '$.tracks.track' AS p FROM chart_responses
  UNION ALL SELECT 'catalog', *, '$.tracks.items' FROM catalog_responses),
s AS (
  SELECT *, CASE WHEN NOT json_valid(body) THEN 'malformed'
                 WHEN json_extract(body, '$.error') IS NOT NULL THEN 'error'
                 WHEN json_extract(body, p) IS NULL OR json_type(json_extract(body, p)) <> 'ARRAY' THEN 'no_records'
            END AS reason FROM pages)
SELECT feed, capture_id, page_offset, page_limit, fetched_at, dt, reason, body FROM s WHERE reason IS NOT NULL
