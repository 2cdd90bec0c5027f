-- Least-squares fit of popularity on ln(1 + playcount) over all matches.
{snapshots}
, pairs AS (
  SELECT ln(1 + c.plays) AS x, CAST(k.popularity AS DOUBLE) AS y
  FROM chart c JOIN catalog k
    ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key
  WHERE k.popularity IS NOT NULL AND c.plays IS NOT NULL AND c.plays >= 0)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pairs
