WITH r AS (SELECT *, lower(trim(grp)) AS v FROM exposures),
k AS (SELECT DISTINCT * FROM r WHERE user_id IS NOT NULL
      AND ((v = 'control' AND landing_page = 'old_page') OR (v = 'treatment' AND landing_page = 'new_page'))),
ku AS (SELECT user_id, count(DISTINCT v) AS arms, count(*) AS n FROM k GROUP BY user_id),
checks AS (
  SELECT 'raw_rows' AS "check", (SELECT count(*) FROM exposures) AS value
  UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM exposures) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exposures))
  UNION ALL SELECT 'bad_group', (SELECT count(*) FROM r WHERE v IS NULL OR v NOT IN ('control', 'treatment'))
  UNION ALL SELECT 'page_mismatch', (SELECT count(*) FROM r WHERE (v = 'control' AND landing_page IS DISTINCT FROM 'old_page')
                                                              OR (v = 'treatment' AND landing_page IS DISTINCT FROM 'new_page'))
  UNION ALL SELECT 'raw_users', (SELECT count(DISTINCT user_id) FROM exposures)
  UNION ALL SELECT 'kept_users', (SELECT count(*) FROM ku)
  UNION ALL SELECT 'both_arms_users', (SELECT count(*) FROM ku WHERE arms > 1)
  UNION ALL SELECT 'repeat_exposure_users', (SELECT count(*) FROM ku WHERE arms = 1 AND n > 1)
  UNION ALL SELECT 'clean_users', (SELECT count(*) FROM ku WHERE arms = 1))
SELECT "check", CAST(value AS BIGINT) AS value FROM checks
