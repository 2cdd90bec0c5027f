-- Streamed formatting ends up equal to formatting each date's capture that counts.
{snapshots}
SELECT dt, id AS track_id, name AS track_name, popularity, artists[1].id AS artist_id,
       artists[1].name AS artist_name,
       list_filter(album.images, lambda i: i.height >= 300)[1].url AS cover_image
FROM catalog
