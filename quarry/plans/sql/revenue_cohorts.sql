WITH l AS (SELECT DISTINCT * FROM purchase_lines WHERE status <> 'canceled' AND customer_id IS NOT NULL),
x AS (SELECT customer_id, CAST(date_trunc('month', CAST(timezone('UTC', ordered_at) AS DATE)) AS DATE) AS month,
             CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38, 4)) AS rev FROM l),
m AS (SELECT customer_id, month, sum(rev) AS rev FROM x GROUP BY 1, 2),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
cells AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_n,
                 count(*) AS active_buyers, CAST(sum(rev) AS DECIMAL(38, 4)) AS revenue FROM c GROUP BY 1, 2)
SELECT a.cohort_month, a.month_n, CAST(b.active_buyers AS BIGINT) AS cohort_buyers,
       CAST(a.active_buyers AS BIGINT) AS active_buyers, a.revenue, a.active_buyers::DOUBLE / b.active_buyers AS retention
FROM cells a JOIN cells b ON a.cohort_month = b.cohort_month AND b.month_n = 0
