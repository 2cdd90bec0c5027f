-- Shared DuckDB CTEs: each date's chart and catalog capture that counts
-- (latest write time, ties to the larger capture id), match keys, and
-- lenient counters.  Included at the top of the reference queries.
WITH
chart_cap AS (
  SELECT dt, capture_id, max(fetched_at) AS last_at FROM chart_tracks GROUP BY dt, capture_id),
chart_best AS (
  SELECT dt, capture_id FROM chart_cap
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY last_at DESC, capture_id DESC) = 1),
chart AS (
  SELECT c.*,
         lower(trim(c.name, ' ')) AS track_key,
         lower(trim(c.artist.name, ' ')) AS artist_key,
         TRY_CAST(NULLIF(regexp_extract(c.playcount, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS BIGINT) AS plays,
         TRY_CAST(NULLIF(regexp_extract(c.listeners, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS BIGINT) AS lst,
         TRY_CAST(NULLIF(regexp_extract(c.duration, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS BIGINT) AS dur
  FROM chart_tracks c JOIN chart_best USING (dt, capture_id)),
catalog_cap AS (
  SELECT dt, capture_id, max(fetched_at) AS last_at FROM catalog_tracks GROUP BY dt, capture_id),
catalog_best AS (
  SELECT dt, capture_id FROM catalog_cap
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY last_at DESC, capture_id DESC) = 1),
catalog AS (
  SELECT k.*,
         lower(trim(k.name, ' ')) AS track_key,
         lower(trim(k.artists[1].name, ' ')) AS artist_key,
         k.artists[1].id AS first_artist_id,
         k.artists[1].name AS first_artist_name
  FROM catalog_tracks k JOIN catalog_best USING (dt, capture_id))
