WITH l AS (SELECT DISTINCT * FROM purchase_lines
           WHERE status <> 'canceled' AND customer_id IS NOT NULL AND brand IS NOT NULL),
b AS (SELECT customer_id, brand, count(*) AS n FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, brand) AS rk,
             sum(n) OVER (PARTITION BY customer_id) AS lines, count(*) OVER (PARTITION BY customer_id) AS brands FROM b)
SELECT customer_id, CAST(lines AS BIGINT) AS lines, CAST(brands AS BIGINT) AS brands, brand AS top_brand,
       CAST(n AS BIGINT) AS top_brand_lines, n::DOUBLE / lines AS top_brand_share
FROM r WHERE rk = 1
