WITH k AS (
  SELECT *, lower(trim(grp)) AS variant FROM exposures
  WHERE user_id IS NOT NULL
    AND ((lower(trim(grp)) = 'control' AND landing_page = 'old_page')
      OR (lower(trim(grp)) = 'treatment' AND landing_page = 'new_page'))),
ua AS (SELECT user_id, count(DISTINCT variant) AS arms FROM k GROUP BY user_id),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exposed_at, device) AS rn FROM k),
units AS (SELECT f.user_id, f.variant, f.exposed_at FROM f JOIN ua USING (user_id) WHERE f.rn = 1 AND ua.arms = 1),
ev AS (SELECT DISTINCT ON (event_id) * FROM site_events WHERE event_id IS NOT NULL),
w AS (SELECT u.user_id, e.event_type, e.ts FROM units u JOIN ev e ON e.user_id = u.user_id
      AND e.ts >= u.exposed_at AND e.ts < u.exposed_at + INTERVAL 48 HOUR),
s1 AS (SELECT user_id, min(ts) AS t1 FROM w WHERE event_type = 'page_view' GROUP BY user_id),
s2 AS (SELECT w.user_id, min(w.ts) AS t2 FROM w JOIN s1 USING (user_id) WHERE event_type = 'add_to_cart' AND w.ts > s1.t1 GROUP BY w.user_id),
s3 AS (SELECT w.user_id, min(w.ts) AS t3 FROM w JOIN s2 USING (user_id) WHERE event_type = 'purchase' AND w.ts > s2.t2 GROUP BY w.user_id),
c AS (SELECT u.variant, count(*) AS c0, count(t1) AS c1, count(t2) AS c2, count(t3) AS c3
      FROM units u LEFT JOIN s1 USING (user_id) LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) GROUP BY u.variant),
l AS (SELECT variant, 0 AS step_no, 'exposed' AS step, c0 AS users, NULL::BIGINT AS prev, c0 FROM c
      UNION ALL SELECT variant, 1, 'page_view', c1, c0, c0 FROM c
      UNION ALL SELECT variant, 2, 'add_to_cart', c2, c1, c0 FROM c
      UNION ALL SELECT variant, 3, 'purchase', c3, c2, c0 FROM c)
SELECT variant, CAST(step_no AS INTEGER) AS step_no, step, CAST(users AS BIGINT) AS users,
       users::DOUBLE / nullif(prev, 0) AS rate_from_previous, users::DOUBLE / nullif(c0, 0) AS rate_from_exposed
FROM l
