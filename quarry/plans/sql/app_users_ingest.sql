SELECT user_id, signup_at, gender, CASE WHEN age BETWEEN 1 AND 100 THEN age END AS age,
       coalesce(age BETWEEN 1 AND 100, false) AS age_valid, lower(trim(country)) AS country, city,
       lower(trim(os)) AS os, source, exp_group
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup_at DESC NULLS LAST, country NULLS LAST,
             os NULLS LAST, gender NULLS LAST, city NULLS LAST, source NULLS LAST) AS rn
      FROM app_users WHERE user_id IS NOT NULL) WHERE rn = 1
