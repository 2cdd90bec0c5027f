-- Per date and market code, distinct track ids available there.
{snapshots}
SELECT dt, market, count(DISTINCT id) AS track_count
FROM (SELECT dt, id, unnest(list_distinct(available_markets)) AS market FROM catalog)
WHERE market IS NOT NULL GROUP BY dt, market
