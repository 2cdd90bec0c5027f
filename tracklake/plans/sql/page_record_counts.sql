-- Status and record counts of every captured page of both feeds.
WITH pages AS (
  SELECT 'chart' AS feed, *, '$.tracks.track' AS p FROM chart_responses
  UNION ALL SELECT 'catalog', *, '$.tracks.items' FROM catalog_responses),
c AS (
  SELECT *, json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN json_extract(body, p) END AS arr FROM pages),
s AS (
  SELECT *, CASE WHEN NOT valid THEN 'malformed'
                 WHEN json_extract(body, '$.error') IS NOT NULL THEN 'error'
                 WHEN arr IS NULL OR json_type(arr) <> 'ARRAY' THEN 'empty'
                 ELSE 'ok' END AS status FROM c)
SELECT feed, capture_id, page_offset, page_limit, fetched_at, status,
       CASE WHEN status = 'ok' THEN CAST(len(list_filter(CAST(arr AS JSON[]), lambda e: json_type(e) <> 'NULL')) AS BIGINT) ELSE 0 END AS record_count,
       CASE WHEN status = 'ok' THEN CAST(len(list_filter(CAST(arr AS JSON[]), lambda e: json_type(e) = 'NULL')) AS BIGINT) ELSE 0 END AS null_elements
FROM s
