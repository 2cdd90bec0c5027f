-- Final landed catalog records: each capture's first-half pages, each from its latest usable copy.
WITH counts AS (
  SELECT capture_id,
         CASE WHEN json_type(json_extract(body, '$.tracks.total')) IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.tracks.total') AS BIGINT) END AS total
  FROM catalog_responses WHERE page_limit = 1 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY fetched_at DESC) = 1),
copies AS (
  SELECT r.* FROM catalog_responses r LEFT JOIN counts c USING (capture_id)
  WHERE r.page_limit = 50 AND r.page_offset % 50 = 0 AND r.page_offset < coalesce(c.total, 0) // 2
    AND json_valid(r.body) AND json_type(json_extract(r.body, '$.tracks.items')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY r.capture_id, r.page_offset, r.page_limit ORDER BY r.fetched_at DESC) = 1),
recs AS (
  SELECT capture_id, dt, page_offset, unnest(range(len(items))) AS item_index, unnest(items) AS rec
  FROM (SELECT *, CAST(json_extract(body, '$.tracks.items') AS JSON[]) AS items FROM copies))
SELECT capture_id, dt, page_offset, item_index,
       json_extract_string(rec, '$.id') AS track_id, json_extract_string(rec, '$.name') AS track_name,
       CAST(json_extract(rec, '$.popularity') AS BIGINT) AS popularity
FROM recs WHERE json_type(rec) <> 'NULL'
