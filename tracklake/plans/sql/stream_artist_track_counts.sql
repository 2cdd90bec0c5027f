-- Streamed artist counts end up equal to distinct ids per exact first artist.
SELECT artists[1].id AS artist_id, artists[1].name AS artist_name, count(DISTINCT id) AS track_count
FROM catalog_tracks GROUP BY artists[1].id, artists[1].name
