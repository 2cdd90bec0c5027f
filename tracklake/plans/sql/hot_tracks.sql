-- Hot tracks: every chart/catalog pair of a date with equal keys.
{snapshots}
SELECT c.name AS track_name, c.artist.name AS artist_name,
       CASE WHEN c.plays IS NOT NULL AND k.popularity IS NOT NULL
                 AND abs(CAST(c.plays AS HUGEINT) * k.popularity) <= 9223372036854775807
            THEN CAST(CAST(c.plays AS HUGEINT) * k.popularity AS BIGINT) END AS dual_score,
       c.plays AS playcount, c.lst AS listeners,
       CAST(coalesce(len(k.available_markets), -1) AS INTEGER) AS country_cnt, c.dt
FROM chart c JOIN catalog k
  ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key
