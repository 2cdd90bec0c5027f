-- Shared DuckDB CTEs: both usage tables over each date's captures that count.
, artist_usage AS (
  SELECT dt, first_artist_id AS artist_id, first_artist_name AS artist_name, count(DISTINCT id) AS track_count
  FROM catalog GROUP BY dt, first_artist_id, first_artist_name),
hot_usage AS (
  SELECT c.dt, c.name AS track_name, c.artist.name AS artist_name,
         CASE WHEN abs(CAST(c.plays AS HUGEINT) * k.popularity) <= 9223372036854775807
              THEN CAST(CAST(c.plays AS HUGEINT) * k.popularity AS BIGINT) END AS dual_score,
         c.plays AS playcount, c.lst AS listeners,
         CAST(coalesce(len(k.available_markets), -1) AS INTEGER) AS country_cnt
  FROM chart c JOIN catalog k
    ON c.dt = k.dt AND c.track_key = k.track_key AND c.artist_key = k.artist_key),
documents AS (
  SELECT 'artist_track_count_metrics' AS index_name, dt,
         [dt, artist_id, artist_name] AS id_values,
         CAST(to_json({'artist_id': artist_id, 'artist_name': artist_name, 'track_count': track_count,
                       'processed_at_utc': '2025-01-01T00:00:00.000000',
                       'import_timestamp': '2025-01-01T00:00:00.000000'}) AS VARCHAR) AS document
  FROM artist_usage
  UNION ALL
  SELECT 'hot_tracks', dt, NULL,
         CAST(to_json({'track_name': track_name, 'artist_name': artist_name, 'dual_score': dual_score,
                       'playcount': playcount, 'listeners': listeners, 'country_cnt': country_cnt,
                       'import_timestamp': '2025-01-01T00:00:00.000000'}) AS VARCHAR)
  FROM hot_usage)
