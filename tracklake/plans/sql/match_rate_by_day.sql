-- Per date with both feeds: rows, matched rows and pairs.
{snapshots}
, cm AS (SELECT dt, count(*) AS chart_rows,
                count(*) FILTER (WHERE EXISTS (SELECT 1 FROM catalog k WHERE k.dt = c.dt
                     AND k.track_key = c.track_key AND k.artist_key = c.artist_key)) AS matched_chart_rows
         FROM chart c GROUP BY dt),
km AS (SELECT dt, count(*) AS catalog_rows,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM chart c WHERE c.dt = k.dt
                   AND c.track_key = k.track_key AND c.artist_key = k.artist_key)) AS matched_catalog_rows
       FROM catalog k GROUP BY dt),
pr AS (SELECT c.dt, count(*) AS pairs FROM chart c JOIN catalog k
         ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key GROUP BY c.dt)
SELECT cm.dt, chart_rows, matched_chart_rows, catalog_rows, matched_catalog_rows,
       coalesce(pairs, 0) AS pairs, matched_chart_rows / chart_rows AS match_rate
FROM cm JOIN km USING (dt) LEFT JOIN pr USING (dt)
