WITH a AS (
  SELECT user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT user_id, ts FROM messages),
ud AS (SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS d FROM a WHERE user_id IS NOT NULL AND ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date FROM ud),
c AS (
  SELECT days.event_date,
         count(DISTINCT ud.user_id) FILTER (WHERE ud.d = days.event_date) AS dau,
         count(DISTINCT ud.user_id) FILTER (WHERE ud.d > days.event_date - 7) AS wau,
         count(DISTINCT ud.user_id) AS mau
  FROM days LEFT JOIN ud ON ud.d <= days.event_date AND ud.d > days.event_date - 30
  GROUP BY days.event_date)
SELECT event_date, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       dau::DOUBLE / nullif(wau, 0) AS stickiness_7, dau::DOUBLE / nullif(mau, 0) AS stickiness_30
FROM c
