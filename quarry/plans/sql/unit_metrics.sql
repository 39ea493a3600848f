WITH k AS (
  SELECT *, lower(trim(grp)) AS variant FROM exposures
  WHERE user_id IS NOT NULL
    AND ((lower(trim(grp)) = 'control' AND landing_page = 'old_page')
      OR (lower(trim(grp)) = 'treatment' AND landing_page = 'new_page'))),
ua AS (SELECT user_id, count(DISTINCT variant) AS arms FROM k GROUP BY user_id),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exposed_at, device) AS rn FROM k),
units AS (SELECT f.user_id, f.variant, f.exposed_at FROM f JOIN ua USING (user_id) WHERE f.rn = 1 AND ua.arms = 1),
ev AS (SELECT DISTINCT ON (event_id) * FROM site_events WHERE event_id IS NOT NULL),
w AS (SELECT u.user_id, e.event_type, e.amount FROM units u JOIN ev e ON e.user_id = u.user_id
      AND e.ts >= u.exposed_at AND e.ts < u.exposed_at + INTERVAL 48 HOUR),
a AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
             count(*) FILTER (WHERE event_type = 'click') AS clicks,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             sum(coalesce(amount, 0)) FILTER (WHERE event_type = 'purchase') AS revenue FROM w GROUP BY user_id)
SELECT u.user_id, u.variant, u.exposed_at, CAST(coalesce(a.page_views, 0) AS BIGINT) AS page_views,
       CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(a.carts, 0) AS BIGINT) AS carts,
       CAST(coalesce(a.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(a.revenue, 0) AS DECIMAL(38, 2)) AS revenue,
       coalesce(a.purchases, 0) > 0 AS converted
FROM units u LEFT JOIN a USING (user_id)
