WITH o AS (SELECT DISTINCT ON (order_id) order_id, status, delivered_at, promised_on FROM purchase_lines
           WHERE order_id IS NOT NULL AND line_no IS NOT NULL ORDER BY order_id, line_no),
d AS (SELECT *, CAST(timezone('UTC', delivered_at) AS DATE) - promised_on AS late FROM o
      WHERE status IN ('delivered', 'returned') AND delivered_at IS NOT NULL AND promised_on IS NOT NULL)
SELECT CAST(date_trunc('month', promised_on) AS DATE) AS promised_month, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE late > 0) AS BIGINT) AS late_orders,
       (count(*) FILTER (WHERE late > 0))::DOUBLE / count(*) AS late_share,
       avg(late::DOUBLE) FILTER (WHERE late > 0) AS mean_days_late
FROM d GROUP BY 1
