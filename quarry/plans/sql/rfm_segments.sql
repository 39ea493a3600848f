WITH l AS (SELECT DISTINCT * FROM purchase_lines WHERE status <> 'canceled' AND customer_id IS NOT NULL),
x AS (SELECT *, CAST(timezone('UTC', ordered_at) AS DATE) AS d,
             CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38, 4)) AS rev FROM l),
c AS (SELECT customer_id, max(d) AS last_order_date, count(DISTINCT order_id) AS orders,
             CAST(sum(rev) AS DECIMAL(38, 4)) AS revenue
      FROM x WHERE d <= DATE '2026-04-30' GROUP BY customer_id),
s AS (SELECT *,
        CAST(ceil(5.0 * (count(*) OVER (ORDER BY last_order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / count(*) OVER ()) AS INTEGER) AS r_score,
        CAST(ceil(5.0 * (count(*) OVER (ORDER BY orders RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / count(*) OVER ()) AS INTEGER) AS f_score,
        CAST(ceil(5.0 * (count(*) OVER (ORDER BY revenue RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / count(*) OVER ()) AS INTEGER) AS m_score
      FROM c)
SELECT customer_id, last_order_date, CAST(orders AS BIGINT) AS orders, revenue, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM s
