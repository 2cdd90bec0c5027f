-- The 100 best hot-track rows of each date, ranked.
{snapshots}
, hot AS (
  SELECT c.dt, c.name AS track_name, c.artist.name AS artist_name,
         CASE WHEN abs(CAST(c.plays AS HUGEINT) * k.popularity) <= 9223372036854775807
              THEN CAST(CAST(c.plays AS HUGEINT) * k.popularity AS BIGINT) END AS dual_score,
         c.plays AS playcount, c.lst AS listeners,
         CAST(coalesce(len(k.available_markets), -1) AS INTEGER) AS country_cnt
  FROM chart c JOIN catalog k
    ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY dual_score DESC NULLS LAST,
         track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST, playcount ASC NULLS FIRST,
         listeners ASC NULLS FIRST, country_cnt ASC NULLS FIRST) AS INTEGER) AS rank
  FROM hot)
SELECT dt, rank, track_name, artist_name, dual_score, playcount, listeners, country_cnt
FROM ranked WHERE rank <= 100
