-- Per date, distinct track ids per exact first artist (id, name).
{snapshots}
SELECT first_artist_id AS artist_id, first_artist_name AS artist_name,
       count(DISTINCT id) AS track_count,
       TIMESTAMP '2025-01-01 00:00:00' AS processed_at_utc, dt
FROM catalog GROUP BY dt, first_artist_id, first_artist_name
