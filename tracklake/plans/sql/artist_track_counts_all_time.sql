-- Distinct track ids per exact first artist over every row.
SELECT artists[1].id AS artist_id, artists[1].name AS artist_name,
       count(DISTINCT id) AS track_count, min(dt) AS first_dt, max(dt) AS last_dt
FROM catalog_tracks GROUP BY artists[1].id, artists[1].name
