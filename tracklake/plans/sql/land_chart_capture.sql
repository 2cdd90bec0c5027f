-- Raw chart records of each date's landed capture (the capture that started last).
WITH caps AS (
  SELECT dt, capture_id, min(fetched_at) AS first_at FROM chart_responses GROUP BY dt, capture_id),
landed AS (
  SELECT dt, capture_id FROM caps
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY first_at DESC, capture_id DESC) = 1),
copies AS (
  SELECT r.* FROM chart_responses r JOIN landed USING (dt, capture_id)
  WHERE json_valid(r.body)
  QUALIFY row_number() OVER (PARTITION BY r.capture_id, r.page_offset ORDER BY r.fetched_at DESC) = 1),
pages AS (
  SELECT *, CAST(json_extract(body, '$.tracks.track') AS JSON[]) AS items FROM copies
  WHERE json_type(json_extract(body, '$.tracks.track')) = 'ARRAY'),
recs AS (
  SELECT dt, capture_id, page_offset, unnest(range(len(items))) AS i, unnest(items) AS rec FROM pages),
typed AS (
  SELECT dt, capture_id, page_offset + i AS pos,
         json_transform(rec, '{"name": "VARCHAR", "duration": "VARCHAR", "playcount": "VARCHAR",
                               "listeners": "VARCHAR", "mbid": "VARCHAR", "url": "VARCHAR",
                               "streamable": {"#text": "VARCHAR", "fulltrack": "VARCHAR"},
                               "artist": {"name": "VARCHAR", "mbid": "VARCHAR", "url": "VARCHAR"},
                               "image": [{"#text": "VARCHAR", "size": "VARCHAR"}]}') AS r
  FROM recs WHERE json_type(rec) <> 'NULL' AND page_offset + i < 500)
SELECT dt, capture_id, pos, r.name, r.duration, r.playcount, r.listeners, r.mbid, r.url,
       r.streamable, r.artist, r.image
FROM typed
