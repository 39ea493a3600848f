WITH a AS (
  SELECT user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT user_id, ts FROM messages),
ud AS (SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS d FROM a WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT 'day' AS grain, d AS period_start, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users FROM ud GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', d) AS DATE), CAST(count(DISTINCT user_id) AS BIGINT) FROM ud GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), CAST(count(DISTINCT user_id) AS BIGINT) FROM ud GROUP BY 2
