WITH ud AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
u AS (
  SELECT user_id, lower(trim(source)) AS src FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_at DESC NULLS LAST, country NULLS LAST,
           os NULLS LAST, gender NULLS LAST, city NULLS LAST, source NULLS LAST) AS rn
    FROM app_users WHERE user_id IS NOT NULL) WHERE rn = 1),
t AS (
  SELECT ud.user_id, ud.day, min(ud.day) OVER (PARTITION BY ud.user_id) AS start_date,
         coalesce(u.src, 'unknown') AS source
  FROM ud LEFT JOIN u USING (user_id)),
cells AS (
  SELECT source, start_date, CAST(day - start_date AS INTEGER) AS day_n, count(*) AS active_users
  FROM t GROUP BY 1, 2, 3)
SELECT a.source, a.start_date, a.day_n, CAST(b.active_users AS BIGINT) AS cohort_users,
       CAST(a.active_users AS BIGINT) AS active_users, a.active_users::DOUBLE / b.active_users AS retention
FROM cells a JOIN cells b ON a.source = b.source AND a.start_date = b.start_date AND b.day_n = 0
