-- Streamed daily plays end up equal to the batch totals of each date's capture.
{snapshots}
SELECT dt, artist_key, sum(plays) AS plays, count(*) AS entries FROM chart GROUP BY dt, artist_key
