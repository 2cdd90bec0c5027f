-- One row per non-null chart record of every captured page copy, positions below 500.
WITH pages AS (
  SELECT *, CAST(json_extract(body, '$.tracks.track') AS JSON[]) AS items
  FROM chart_responses
  WHERE json_valid(body) AND json_type(json_extract(body, '$.tracks.track')) = 'ARRAY'),
recs AS (
  SELECT capture_id, page_offset, fetched_at,
         unnest(range(len(items))) AS i, unnest(items) AS rec FROM pages)
SELECT capture_id, page_offset, fetched_at, page_offset + i AS pos,
       json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.artist.name') AS artist_name,
       json_extract_string(rec, '$.playcount') AS playcount, json_extract_string(rec, '$.listeners') AS listeners
FROM recs WHERE json_type(rec) <> 'NULL' AND page_offset + i < 500
