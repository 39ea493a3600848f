WITH v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users,
         CAST(count(*) FILTER (WHERE lower(trim(action)) = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE lower(trim(action)) = 'like') AS BIGINT) AS likes
  FROM v GROUP BY 1),
l AS (
  SELECT event_date, 'users' AS metric, users AS value FROM d
  UNION ALL SELECT event_date, 'views', views FROM d
  UNION ALL SELECT event_date, 'likes', likes FROM d)
SELECT a.event_date, a.metric, a.value, p1.value AS prev_1, p7.value AS prev_7,
       a.value - p1.value AS abs_change_1, (a.value - p1.value)::DOUBLE / nullif(p1.value, 0) AS rel_change_1,
       a.value - p7.value AS abs_change_7, (a.value - p7.value)::DOUBLE / nullif(p7.value, 0) AS rel_change_7
FROM l a
LEFT JOIN l p1 ON p1.metric = a.metric AND p1.event_date = a.event_date - INTERVAL 1 DAY
LEFT JOIN l p7 ON p7.metric = a.metric AND p7.event_date = a.event_date - INTERVAL 7 DAY
