-- Hot-track matches of each date rolled up to the chart artist.
{snapshots}
, hot AS (
  SELECT c.dt, c.name AS track_name, c.artist.name AS artist_name,
         CASE WHEN abs(CAST(c.plays AS HUGEINT) * k.popularity) <= 9223372036854775807
              THEN CAST(CAST(c.plays AS HUGEINT) * k.popularity AS BIGINT) END AS dual_score
  FROM chart c JOIN catalog k
    ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key)
SELECT dt, artist_name, CAST(sum(dual_score) AS BIGINT) AS total_score, count(*) AS matched_rows,
       count(DISTINCT track_name) AS distinct_titles
FROM hot GROUP BY dt, artist_name
