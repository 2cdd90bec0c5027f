-- Per catalog capture, the 50-record pages below half the count request's total.
WITH counts AS (
  SELECT capture_id,
         CASE WHEN json_type(json_extract(body, '$.tracks.total')) IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.tracks.total') AS BIGINT) END AS total
  FROM catalog_responses WHERE page_limit = 1 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY fetched_at DESC) = 1),
pages AS (SELECT DISTINCT capture_id, dt, page_offset FROM catalog_responses WHERE page_limit = 50)
SELECT p.capture_id, p.dt, coalesce(c.total, 0) AS total, p.page_offset
FROM pages p LEFT JOIN counts c USING (capture_id)
WHERE p.page_offset % 50 = 0 AND p.page_offset < coalesce(c.total, 0) // 2
