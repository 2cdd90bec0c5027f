-- Rows held per date after emptying the first date and rewriting the last.
{snapshots}
, days AS (SELECT DISTINCT dt FROM chart_tracks),
held AS (SELECT dt, count(*) AS n FROM chart GROUP BY dt)
SELECT d.dt, CASE WHEN d.dt = (SELECT min(dt) FROM chart_tracks) THEN 0 ELSE coalesce(held.n, 0) END AS row_count
FROM days d LEFT JOIN held USING (dt)
