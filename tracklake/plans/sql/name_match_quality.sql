-- Per date with both feeds: name pairs, true pairs and correct pairs of judged rows.
{snapshots}
, listed AS (SELECT DISTINCT mbid, upper(replace(isrc, '-', '')) AS isrc FROM recording_isrcs WHERE mbid <> '' AND isrc <> ''),
c AS (SELECT * FROM chart WHERE mbid IN (SELECT mbid FROM listed)),
k AS (SELECT *, upper(replace(external_ids.isrc, '-', '')) AS isrc FROM catalog
      WHERE upper(replace(external_ids.isrc, '-', '')) IN (SELECT isrc FROM listed)),
named AS (SELECT c.dt, count(*) AS n, count(*) FILTER (WHERE (c.mbid, k.isrc) IN (SELECT (mbid, isrc) FROM listed)) AS good
          FROM c JOIN k ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key GROUP BY c.dt),
true_ones AS (SELECT c.dt, count(*) AS n FROM c JOIN listed l ON c.mbid = l.mbid JOIN k ON k.dt = c.dt AND k.isrc = l.isrc GROUP BY c.dt),
days AS (SELECT DISTINCT dt FROM chart INTERSECT SELECT DISTINCT dt FROM catalog)
SELECT dt, coalesce(named.n, 0) AS name_pairs, coalesce(true_ones.n, 0) AS true_pairs, coalesce(good, 0) AS correct_pairs,
       good / nullif(named.n, 0) AS "precision", coalesce(good, 0) / nullif(true_ones.n, 0) AS recall
FROM days LEFT JOIN named USING (dt) LEFT JOIN true_ones USING (dt)
