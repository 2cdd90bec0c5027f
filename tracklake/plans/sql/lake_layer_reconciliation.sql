-- Per date in either landed table: row counts of every layer and whether they agree.
{snapshots}
, days AS (SELECT dt FROM chart_tracks UNION SELECT dt FROM catalog_tracks),
cr AS (SELECT dt, count(*) AS n FROM chart GROUP BY dt),
kr AS (SELECT dt, count(*) AS n FROM catalog GROUP BY dt),
ck AS (SELECT dt, track_key, artist_key, count(*) AS n FROM chart
       WHERE track_key IS NOT NULL AND artist_key IS NOT NULL GROUP BY ALL),
kk AS (SELECT dt, track_key, artist_key, count(*) AS n FROM catalog
       WHERE track_key IS NOT NULL AND artist_key IS NOT NULL GROUP BY ALL),
pairs AS (SELECT ck.dt, sum(ck.n * kk.n) AS n FROM ck JOIN kk USING (dt, track_key, artist_key) GROUP BY ck.dt),
hot AS (SELECT c.dt, count(*) AS n FROM chart c JOIN catalog k
          ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key GROUP BY c.dt),
groups AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, first_artist_id, first_artist_name FROM catalog) GROUP BY dt)
SELECT d.dt, coalesce(cr.n, 0) AS chart_raw, coalesce(cr.n, 0) AS chart_formatted,
       coalesce(kr.n, 0) AS catalog_raw, coalesce(kr.n, 0) AS catalog_formatted,
       CAST(coalesce(pairs.n, 0) AS BIGINT) AS expected_pairs, coalesce(hot.n, 0) AS hot_rows,
       coalesce(groups.n, 0) AS artist_groups, coalesce(pairs.n, 0) = coalesce(hot.n, 0) AS ok
FROM days d LEFT JOIN cr USING (dt) LEFT JOIN kr USING (dt) LEFT JOIN pairs USING (dt)
LEFT JOIN hot USING (dt) LEFT JOIN groups USING (dt)
