WITH o AS (SELECT customer_id, order_id, min(ordered_at) AS t FROM purchase_lines
           WHERE status <> 'canceled' AND customer_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer_id,
             CAST(timezone('UTC', t) AS DATE) - CAST(timezone('UTC', lag(t) OVER (PARTITION BY customer_id ORDER BY t, order_id)) AS DATE) AS gap
      FROM o)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, avg(gap::DOUBLE) AS mean_days,
       quantile_cont(gap::DOUBLE, 0.5) AS median_days
FROM g GROUP BY customer_id
