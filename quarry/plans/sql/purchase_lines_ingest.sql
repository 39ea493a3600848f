SELECT order_id, line_no, customer_id, ordered_at, status, product_id, brand, quantity, unit_price, discount,
       promised_on, delivered_at, CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38, 4)) AS line_revenue,
       CAST(date_trunc('month', CAST(timezone('UTC', ordered_at) AS DATE)) AS DATE) AS order_month
FROM (SELECT DISTINCT ON (order_id, line_no) * FROM purchase_lines
      WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND product_id IS NOT NULL AND ordered_at IS NOT NULL
        AND status IN ('delivered', 'shipped', 'canceled', 'returned') AND quantity >= 1 AND unit_price >= 0
        AND discount BETWEEN 0 AND 1)
