WITH k AS (
  SELECT *, lower(trim(grp)) AS variant FROM exposures
  WHERE user_id IS NOT NULL
    AND ((lower(trim(grp)) = 'control' AND landing_page = 'old_page')
      OR (lower(trim(grp)) = 'treatment' AND landing_page = 'new_page'))),
ua AS (SELECT user_id, count(DISTINCT variant) AS arms FROM k GROUP BY user_id),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exposed_at, device) AS rn FROM k),
units AS (SELECT f.user_id, f.variant, f.exposed_at FROM f JOIN ua USING (user_id) WHERE f.rn = 1 AND ua.arms = 1),
ev AS (SELECT DISTINCT ON (event_id) * FROM site_events WHERE event_id IS NOT NULL),
fp AS (SELECT u.user_id, min(e.ts) AS first_ts FROM units u JOIN site_events e ON e.user_id = u.user_id
       AND e.event_type = 'purchase' AND e.ts >= u.exposed_at GROUP BY u.user_id),
hours AS (SELECT CAST(unnest(range(1, 49)) AS INTEGER) AS hour)
SELECT u.variant, h.hour, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE fp.first_ts < u.exposed_at + to_hours(h.hour)) AS BIGINT) AS converted,
       (count(*) FILTER (WHERE fp.first_ts < u.exposed_at + to_hours(h.hour)))::DOUBLE / count(*) AS share
FROM units u CROSS JOIN hours h LEFT JOIN fp USING (user_id) GROUP BY u.variant, h.hour
