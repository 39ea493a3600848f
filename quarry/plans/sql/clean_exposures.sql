WITH k AS (
  SELECT *, lower(trim(grp)) AS variant FROM exposures
  WHERE user_id IS NOT NULL
    AND ((lower(trim(grp)) = 'control' AND landing_page = 'old_page')
      OR (lower(trim(grp)) = 'treatment' AND landing_page = 'new_page'))),
u AS (SELECT user_id, count(DISTINCT variant) AS arms, count(*) AS exposures FROM k GROUP BY user_id),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exposed_at, device) AS rn FROM k)
SELECT f.user_id, f.variant, f.exposed_at, f.landing_page, f.device, CAST(u.exposures AS BIGINT) AS exposures
FROM f JOIN u USING (user_id) WHERE f.rn = 1 AND u.arms = 1
