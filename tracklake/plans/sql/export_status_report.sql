-- Per landed date and usage table: whether a snapshot exists and its document count.
{snapshots}
, days AS (SELECT dt FROM chart_tracks UNION SELECT dt FROM catalog_tracks),
art AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, first_artist_id, first_artist_name FROM catalog) GROUP BY dt),
hot AS (SELECT dt, count(*) AS n FROM (
          SELECT c.dt FROM chart c JOIN catalog k
            ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key) GROUP BY dt),
both_days AS (SELECT DISTINCT dt FROM chart WHERE dt IN (SELECT dt FROM catalog)),
cat_days AS (SELECT DISTINCT dt FROM catalog)
SELECT d.dt, 'artist_track_count_metrics' AS table_name,
       CASE WHEN d.dt IN (SELECT dt FROM cat_days) THEN 'ok' ELSE 'missing' END AS status,
       CAST(coalesce(art.n, 0) AS BIGINT) AS docs,
       CASE WHEN d.dt IN (SELECT dt FROM cat_days) THEN NULL
            ELSE 'no artist_track_count_metrics snapshot for ' || d.dt END AS error
FROM days d LEFT JOIN art USING (dt)
UNION ALL
SELECT d.dt, 'hot_tracks',
       CASE WHEN d.dt IN (SELECT dt FROM both_days) THEN 'ok' ELSE 'missing' END,
       CAST(coalesce(hot.n, 0) AS BIGINT),
       CASE WHEN d.dt IN (SELECT dt FROM both_days) THEN NULL ELSE 'no hot_tracks snapshot for ' || d.dt END
FROM days d LEFT JOIN hot USING (dt)
