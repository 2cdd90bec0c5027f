-- One row per non-null catalog record of every captured page copy.
WITH pages AS (
  SELECT *, CAST(json_extract(body, '$.tracks.items') AS JSON[]) AS items
  FROM catalog_responses
  WHERE json_valid(body) AND json_type(json_extract(body, '$.tracks.items')) = 'ARRAY'),
recs AS (
  SELECT capture_id, page_offset, page_limit, fetched_at,
         unnest(range(len(items))) AS item_index, unnest(items) AS rec FROM pages)
SELECT capture_id, page_offset, page_limit, fetched_at, item_index,
       json_extract_string(rec, '$.id') AS track_id, json_extract_string(rec, '$.name') AS track_name,
       CAST(json_extract(rec, '$.popularity') AS BIGINT) AS popularity,
       json_extract_string(rec, '$.artists[0].id') AS artist_id,
       CASE WHEN json_type(json_extract(rec, '$.available_markets')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(rec, '$.available_markets')) AS INTEGER) END AS market_count
FROM recs WHERE json_type(rec) <> 'NULL'
