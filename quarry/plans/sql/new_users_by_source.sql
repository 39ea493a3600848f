WITH a AS (
  SELECT user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT user_id, ts FROM messages),
f AS (SELECT user_id, min(CAST(timezone('UTC', ts) AS DATE)) AS event_date FROM a
      WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
u AS (
  SELECT user_id, lower(trim(source)) AS src FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_at DESC NULLS LAST, country NULLS LAST,
           os NULLS LAST, gender NULLS LAST, city NULLS LAST, source NULLS LAST) AS rn
    FROM app_users WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT event_date, coalesce(u.src, 'unknown') AS source, CAST(count(*) AS BIGINT) AS new_users
FROM f LEFT JOIN u USING (user_id) GROUP BY 1, 2
