WITH l AS (SELECT DISTINCT * FROM purchase_lines WHERE status <> 'canceled'),
p AS (SELECT product_id, CAST(sum(CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38, 4))) AS DECIMAL(38, 4)) AS revenue
      FROM l GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rk,
             coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(revenue) OVER () AS total FROM p)
SELECT product_id, CAST(rk AS BIGINT) AS rank, revenue,
       CASE WHEN total <> 0 THEN revenue::DOUBLE / total::DOUBLE END AS share,
       CASE WHEN total <> 0 THEN before::DOUBLE / total::DOUBLE END AS cum_share_before,
       CASE WHEN total = 0 THEN 'C' WHEN before::DOUBLE / total::DOUBLE < 0.8 THEN 'A'
            WHEN before::DOUBLE / total::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
