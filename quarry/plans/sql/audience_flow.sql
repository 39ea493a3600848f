WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS week
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM uw),
t AS (SELECT user_id, week, lag(week) OVER (PARTITION BY user_id ORDER BY week) AS prev FROM uw),
present AS (
  SELECT w.week,
         count(*) FILTER (WHERE t.user_id IS NOT NULL AND t.prev IS NULL) AS new_users,
         count(*) FILTER (WHERE t.week - t.prev = 7) AS retained_users,
         count(*) FILTER (WHERE t.week - t.prev > 7) AS returned_users
  FROM weeks w LEFT JOIN t ON t.week = w.week GROUP BY w.week),
lost AS (
  SELECT w.week, count(p.user_id) AS lost_users
  FROM weeks w
  LEFT JOIN uw p ON p.week = CAST(w.week - INTERVAL 7 DAY AS DATE)
   AND NOT EXISTS (SELECT 1 FROM uw c WHERE c.user_id = p.user_id AND c.week = w.week)
  GROUP BY w.week)
SELECT p.week AS week_start, CAST(p.new_users AS BIGINT) AS new_users,
       CAST(p.retained_users AS BIGINT) AS retained_users, CAST(p.returned_users AS BIGINT) AS returned_users,
       CAST(l.lost_users AS BIGINT) AS lost_users
FROM present p JOIN lost l USING (week)
