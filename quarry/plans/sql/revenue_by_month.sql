WITH l AS (SELECT DISTINCT * FROM purchase_lines WHERE status <> 'canceled'),
x AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', ordered_at) AS DATE)) AS DATE) AS month,
             CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38, 4)) AS rev FROM l)
SELECT month, CAST(sum(rev) AS DECIMAL(38, 4)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       sum(rev)::DOUBLE / count(DISTINCT order_id) AS revenue_per_order,
       (sum(rev) FILTER (WHERE customer_id IS NOT NULL))::DOUBLE / nullif(count(DISTINCT customer_id), 0) AS revenue_per_buyer
FROM x GROUP BY month
