-- Formatted chart rows of each date's capture that counts.
{snapshots}
SELECT name AS track_name, artist.name AS artist_name, plays AS playcount, lst AS listeners,
       dur AS duration_ms, mbid AS track_mbid, artist.mbid AS artist_mbid, url AS track_url,
       artist.url AS artist_url,
       list_filter(image, lambda i: i.size = 'extralarge')[1]."#text" AS cover_image,
       TIMESTAMP '2025-01-01 00:00:00' AS ingestion_time_utc, dt
FROM chart
