-- Each distinct landed catalog row once.
SELECT capture_id, dt, fetched_at, id, name, popularity, available_markets
FROM (SELECT DISTINCT * FROM catalog_tracks)
