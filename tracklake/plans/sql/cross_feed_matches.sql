-- Every match of a date with both feeds' measures.
{snapshots}
SELECT c.dt, c.pos AS chart_pos, c.name AS track_name, c.artist.name AS artist_name,
       k.id AS track_id, k.album.id AS album_id, k.album.name AS album_name, k.popularity,
       c.plays AS playcount, c.lst AS listeners,
       CASE WHEN abs(CAST(c.plays AS HUGEINT) * k.popularity) <= 9223372036854775807
            THEN CAST(CAST(c.plays AS HUGEINT) * k.popularity AS BIGINT) END AS dual_score,
       ((k.duration_ms + 300) // 600) / 100 AS duration_min,
       CAST(coalesce(len(k.available_markets), -1) AS INTEGER) AS country_cnt
FROM chart c JOIN catalog k
  ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key
