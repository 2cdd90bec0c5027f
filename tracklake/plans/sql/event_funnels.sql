-- Each user's longest chain of steps within a day, from all chains there are, and its earliest end.
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
one AS (SELECT user_id, ts AS begin, ts FROM e WHERE event_type = 'view'),
two AS (
  SELECT DISTINCT o.user_id, o.begin, e.ts FROM one o JOIN e
    ON e.user_id = o.user_id AND e.event_type = 'click' AND e.ts > o.ts AND e.ts <= o.begin + INTERVAL 24 HOUR),
three AS (
  SELECT DISTINCT o.user_id, o.begin, e.ts FROM two o JOIN e
    ON e.user_id = o.user_id AND e.event_type = 'signup' AND e.ts > o.ts AND e.ts <= o.begin + INTERVAL 24 HOUR),
four AS (
  SELECT DISTINCT o.user_id, o.begin, e.ts FROM three o JOIN e
    ON e.user_id = o.user_id AND e.event_type = 'purchase' AND e.ts > o.ts AND e.ts <= o.begin + INTERVAL 24 HOUR),
chains AS (
  SELECT user_id, 1 AS steps, ts FROM one UNION ALL SELECT user_id, 2, ts FROM two
  UNION ALL SELECT user_id, 3, ts FROM three UNION ALL SELECT user_id, 4, ts FROM four)
SELECT user_id, steps, min(ts) AS reached_at FROM chains
WHERE (user_id, steps) IN (SELECT (user_id, max(steps)) FROM chains GROUP BY user_id)
GROUP BY user_id, steps
