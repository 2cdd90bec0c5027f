-- Final landed chart records: each page's latest copy that parses and holds records, and the newest record of each position.
WITH pages AS (
  SELECT capture_id, page_offset, page_limit, fetched_at, dt, body FROM chart_responses
  UNION ALL
  SELECT capture_id, page_offset, page_limit, fetched_at, dt, body FROM backfill_pages WHERE feed = 'chart'),
copies AS (
  SELECT * FROM pages
  WHERE json_valid(body) AND json_type(json_extract(body, '$.tracks.track')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY capture_id, page_offset ORDER BY fetched_at DESC, page_limit DESC) = 1),
recs AS (
  SELECT capture_id, dt, page_offset, fetched_at, unnest(range(len(items))) AS i, unnest(items) AS rec
  FROM (SELECT *, CAST(json_extract(body, '$.tracks.track') AS JSON[]) AS items FROM copies))
SELECT capture_id, dt, page_offset + i AS pos,
       json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.artist.name') AS artist_name,
       json_extract_string(rec, '$.playcount') AS playcount, json_extract_string(rec, '$.listeners') AS listeners
FROM recs WHERE json_type(rec) <> 'NULL' AND page_offset + i < 500
QUALIFY row_number() OVER (PARTITION BY capture_id, page_offset + i ORDER BY fetched_at DESC, page_offset DESC) = 1
