chart_caps AS (SELECT dt, capture_id, min(fetched_at) AS first_at FROM chart_pages GROUP BY dt, capture_id),
chart_landed_cap AS (
  SELECT dt, capture_id FROM chart_caps
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY first_at DESC, capture_id DESC) = 1),
chart_copies AS (
  SELECT r.* FROM chart_pages r JOIN chart_landed_cap USING (dt, capture_id)
  WHERE json_valid(r.body)
  QUALIFY row_number() OVER (PARTITION BY r.capture_id, r.page_offset ORDER BY r.fetched_at DESC) = 1),
chart_recs AS (
  SELECT dt, page_offset, unnest(range(len(items))) AS i, unnest(items) AS rec
  FROM (SELECT *, CAST(json_extract(body, '$.tracks.track') AS JSON[]) AS items FROM chart_copies
        WHERE json_type(json_extract(body, '$.tracks.track')) = 'ARRAY')),
chart AS (
  SELECT dt, lower(trim(json_extract_string(rec, '$.name'), ' ')) AS tk,
         lower(trim(json_extract_string(rec, '$.artist.name'), ' ')) AS ak
  FROM chart_recs WHERE json_type(rec) <> 'NULL' AND page_offset + i < 500),
cat_caps AS (SELECT dt, capture_id, min(fetched_at) AS first_at FROM catalog_pages GROUP BY dt, capture_id),
cat_landed_cap AS (
  SELECT dt, capture_id FROM cat_caps
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY first_at DESC, capture_id DESC) = 1),
cat_pages AS (SELECT r.* FROM catalog_pages r JOIN cat_landed_cap USING (dt, capture_id)),
cat_counts AS (
  SELECT capture_id,
         CASE WHEN json_type(json_extract(body, '$.tracks.total')) IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.tracks.total') AS BIGINT) END AS total
  FROM cat_pages WHERE page_limit = 1 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY fetched_at DESC) = 1),
cat_copies AS (
  SELECT p.* FROM cat_pages p LEFT JOIN cat_counts c USING (capture_id)
  WHERE p.page_limit = 50 AND p.page_offset % 50 = 0 AND p.page_offset < coalesce(c.total, 0) // 2
    AND json_valid(p.body)
  QUALIFY row_number() OVER (PARTITION BY p.capture_id, p.page_offset ORDER BY p.fetched_at DESC) = 1),
cat_recs AS (
  SELECT dt, unnest(items) AS rec
  FROM (SELECT *, CAST(json_extract(body, '$.tracks.items') AS JSON[]) AS items FROM cat_copies
        WHERE json_type(json_extract(body, '$.tracks.items')) = 'ARRAY')),
catalog AS (
  SELECT dt, json_extract_string(rec, '$.id') AS id,
         json_extract_string(rec, '$.artists[0].id') AS artist_id,
         json_extract_string(rec, '$.artists[0].name') AS artist_name,
         lower(trim(json_extract_string(rec, '$.name'), ' ')) AS tk,
         lower(trim(json_extract_string(rec, '$.artists[0].name'), ' ')) AS ak
  FROM cat_recs WHERE json_type(rec) <> 'NULL'),
rc AS (SELECT dt, count(*) AS n FROM chart GROUP BY dt),
rk AS (SELECT dt, count(*) AS n FROM catalog GROUP BY dt),
art AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, artist_id, artist_name FROM catalog) GROUP BY dt),
pairs AS (SELECT c.dt, count(*) AS n FROM chart c JOIN catalog k ON c.dt = k.dt AND c.tk = k.tk AND c.ak = k.ak
          GROUP BY c.dt),
hot AS (SELECT rc.dt, coalesce(pairs.n, 0) AS n FROM rc JOIN rk USING (dt) LEFT JOIN pairs USING (dt))
