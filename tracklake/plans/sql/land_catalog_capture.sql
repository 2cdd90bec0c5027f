-- Raw catalog records of each date's landed capture: the capture that started last,
-- its collection-window pages, each from its latest copy that parses.
WITH caps AS (
  SELECT dt, capture_id, min(fetched_at) AS first_at FROM catalog_responses GROUP BY dt, capture_id),
landed AS (
  SELECT dt, capture_id FROM caps
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY first_at DESC, capture_id DESC) = 1),
pages AS (SELECT r.* FROM catalog_responses r JOIN landed USING (dt, capture_id)),
counts AS (
  SELECT capture_id,
         CASE WHEN json_type(json_extract(body, '$.tracks.total')) IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.tracks.total') AS BIGINT) END AS total
  FROM pages WHERE page_limit = 1 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY fetched_at DESC) = 1),
copies AS (
  SELECT p.* FROM pages p LEFT JOIN counts c USING (capture_id)
  WHERE p.page_limit = 50 AND p.page_offset % 50 = 0 AND p.page_offset < coalesce(c.total, 0) // 2
    AND json_valid(p.body)
  QUALIFY row_number() OVER (PARTITION BY p.capture_id, p.page_offset ORDER BY p.fetched_at DESC) = 1),
recs AS (
  SELECT dt, capture_id, page_offset, unnest(range(len(items))) AS item_index, unnest(items) AS rec
  FROM (SELECT *, CAST(json_extract(body, '$.tracks.items') AS JSON[]) AS items FROM copies
        WHERE json_type(json_extract(body, '$.tracks.items')) = 'ARRAY')),
typed AS (
  SELECT dt, capture_id, page_offset, item_index,
         json_transform(rec, '{"album": {"album_type": "VARCHAR", "artists": [{"external_urls": {"spotify": "VARCHAR"}, "href": "VARCHAR", "id": "VARCHAR", "name": "VARCHAR", "type": "VARCHAR", "uri": "VARCHAR"}], "available_markets": ["VARCHAR"], "external_urls": {"spotify": "VARCHAR"}, "href": "VARCHAR", "id": "VARCHAR", "images": [{"height": "BIGINT", "width": "BIGINT", "url": "VARCHAR"}], "is_playable": "BOOLEAN", "name": "VARCHAR", "release_date": "VARCHAR", "release_date_precision": "VARCHAR", "total_tracks": "BIGINT", "type": "VARCHAR", "uri": "VARCHAR"}, "artists": [{"external_urls": {"spotify": "VARCHAR"}, "href": "VARCHAR", "id": "VARCHAR", "name": "VARCHAR", "type": "VARCHAR", "uri": "VARCHAR"}], "available_markets": ["VARCHAR"], "disc_number": "BIGINT", "duration_ms": "BIGINT", "explicit": "BOOLEAN", "external_ids": {"isrc": "VARCHAR"}, "external_urls": {"spotify": "VARCHAR"}, "href": "VARCHAR", "id": "VARCHAR", "is_local": "BOOLEAN", "is_playable": "BOOLEAN", "name": "VARCHAR", "popularity": "BIGINT", "preview_url": "VARCHAR", "track_number": "BIGINT", "type": "VARCHAR", "uri": "VARCHAR"}') AS r
  FROM recs WHERE json_type(rec) <> 'NULL')
SELECT dt, capture_id, page_offset, item_index, r.album, r.artists, r.available_markets, r.disc_number, r.duration_ms, r.explicit, r.external_ids, r.external_urls, r.href, r.id, r.is_local, r.is_playable, r.name, r.popularity, r.preview_url, r.track_number, r.type, r.uri
FROM typed
