WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS week
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM uw),
cells AS (
  SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_n, count(*) AS active_users
  FROM c GROUP BY 1, 2)
SELECT a.cohort_week, a.week_n, CAST(b.active_users AS BIGINT) AS cohort_users,
       CAST(a.active_users AS BIGINT) AS active_users, a.active_users::DOUBLE / b.active_users AS retention
FROM cells a JOIN cells b ON a.cohort_week = b.cohort_week AND b.week_n = 0
