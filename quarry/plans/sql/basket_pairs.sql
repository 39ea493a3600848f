WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines WHERE status <> 'canceled'),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS t
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(t AS BIGINT) AS orders_together, t::DOUBLE / n.n AS support,
       t::DOUBLE / pa.k AS confidence_ab, t::DOUBLE / pb.k AS confidence_ba,
       t::DOUBLE * n.n / (pa.k::DOUBLE * pb.k) AS lift
FROM pr JOIN p pa ON pa.product_id = pr.product_a JOIN p pb ON pb.product_id = pr.product_b, n
