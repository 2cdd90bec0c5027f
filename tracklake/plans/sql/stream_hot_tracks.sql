-- Streamed hot tracks end up equal to the batch hot tracks of every date.
{snapshots}
SELECT c.dt, c.name AS track_name, c.artist.name AS artist_name,
       CASE WHEN abs(CAST(c.plays AS HUGEINT) * k.popularity) <= 9223372036854775807
            THEN CAST(CAST(c.plays AS HUGEINT) * k.popularity AS BIGINT) END AS dual_score,
       c.plays AS playcount, c.lst AS listeners,
       CAST(coalesce(len(k.available_markets), -1) AS INTEGER) AS country_cnt
FROM chart c JOIN catalog k
  ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key
