WITH counted AS (
  SELECT event_id, user_id, event_type, ts FROM events
  WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
), clicks AS (
  SELECT DISTINCT event_id, user_id, ts FROM counted WHERE event_type = 'click'
), judged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM counted p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
      AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
  ) AS bought
  FROM clicks c
)
SELECT event_id, user_id, bought::INT AS label FROM judged
WHERE bought OR ts < (SELECT max(ts) FROM counted) - INTERVAL 24 HOUR
