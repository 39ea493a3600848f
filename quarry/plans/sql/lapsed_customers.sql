WITH l AS (SELECT customer_id, max(CAST(timezone('UTC', ordered_at) AS DATE)) AS last_order_date
           FROM purchase_lines
           WHERE status <> 'canceled' AND customer_id IS NOT NULL AND CAST(timezone('UTC', ordered_at) AS DATE) <= DATE '2026-04-30'
           GROUP BY customer_id),
s AS (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
SELECT s.customer_id, l.last_order_date, CAST(DATE '2026-04-30' - l.last_order_date AS INTEGER) AS days_since_last
FROM s LEFT JOIN l USING (customer_id)
WHERE l.last_order_date IS NULL OR l.last_order_date < DATE '2026-04-30' - 179
