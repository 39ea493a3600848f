WITH v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
u AS (
  SELECT user_id, lower(trim(country)) AS country, lower(trim(os)) AS os, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_at DESC NULLS LAST, country NULLS LAST,
           os NULLS LAST, gender NULLS LAST, city NULLS LAST, source NULLS LAST) AS rn
    FROM app_users WHERE user_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT v.user_id, u.country, u.os, u.gender FROM v LEFT JOIN u USING (user_id))
SELECT country, os, gender, CAST(grouping(country, os, gender) AS INTEGER) AS grouping_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS actions,
       count(*)::DOUBLE / count(DISTINCT user_id) AS actions_per_user
FROM j GROUP BY CUBE (country, os, gender)
