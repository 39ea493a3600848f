WITH a AS (
  SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS d, 1 AS f, 0 AS m FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT user_id, CAST(timezone('UTC', ts) AS DATE), 0, 1 FROM messages),
u AS (SELECT user_id, d, max(f) AS f, max(m) AS m FROM a WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT d AS event_date, CAST(count(*) FILTER (WHERE f = 1 AND m = 0) AS BIGINT) AS feed_only,
       CAST(count(*) FILTER (WHERE f = 0 AND m = 1) AS BIGINT) AS messenger_only,
       CAST(count(*) FILTER (WHERE f = 1 AND m = 1) AS BIGINT) AS both
FROM u GROUP BY d
