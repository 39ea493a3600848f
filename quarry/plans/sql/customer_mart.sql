WITH l AS (SELECT DISTINCT * FROM purchase_lines WHERE status <> 'canceled'),
x AS (SELECT *, CAST(timezone('UTC', ordered_at) AS DATE) AS d,
             CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38, 4)) AS rev FROM l),
p AS (SELECT customer_id, min(d) AS first_order_date, max(d) AS last_order_date, count(DISTINCT order_id) AS orders,
             count(*) AS lines, sum(quantity) AS items, sum(rev) AS revenue
      FROM x WHERE d <= DATE '2026-04-30' GROUP BY customer_id),
s AS (SELECT DISTINCT ON (customer_id) * FROM shoppers WHERE customer_id IS NOT NULL)
SELECT s.customer_id, s.country, s.loyalty_tier, p.first_order_date, p.last_order_date,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders, CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.items, 0) AS BIGINT) AS items, CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 4)) AS revenue,
       coalesce(p.orders, 0) >= 2 AS is_repeat, CAST(DATE '2026-04-30' - p.last_order_date AS INTEGER) AS days_since_last,
       p.last_order_date IS NULL OR p.last_order_date < DATE '2026-04-30' - 179 AS is_lapsed
FROM s LEFT JOIN p USING (customer_id)
