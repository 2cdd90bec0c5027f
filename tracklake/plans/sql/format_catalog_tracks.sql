-- Formatted catalog rows of each date's capture that counts.
{snapshots}
SELECT name AS track_name, id AS track_id, duration_ms, explicit, popularity, preview_url,
       track_number, disc_number, external_ids.isrc AS isrc, external_urls.spotify AS track_url,
       uri AS track_uri, is_playable, is_local, available_markets,
       artists[1].name AS artist_name, artists[1].id AS artist_id,
       artists[1].external_urls.spotify AS artist_url, artists[1].uri AS artist_uri,
       album.name AS album_name, album.id AS album_id, album.album_type AS album_type,
       album.release_date AS release_date, album.release_date_precision AS release_date_precision,
       album.total_tracks AS album_total_tracks, album.external_urls.spotify AS album_url,
       album.uri AS album_uri,
       list_filter(album.images, lambda i: i.height >= 300)[1].url AS cover_image,
       TIMESTAMP '2025-01-01 00:00:00' AS ingestion_time_utc, dt
FROM catalog
