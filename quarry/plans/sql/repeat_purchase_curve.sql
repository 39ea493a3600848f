WITH o AS (
  SELECT customer_id, order_id, CAST(timezone('UTC', min(ordered_at)) AS DATE) AS d FROM purchase_lines
  WHERE status <> 'canceled' AND customer_id IS NOT NULL AND CAST(timezone('UTC', ordered_at) AS DATE) <= DATE '2026-04-30' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d, order_id) AS k, lead(d) OVER (PARTITION BY customer_id ORDER BY d, order_id) AS nxt FROM o),
t AS (SELECT country, coalesce(nxt, DATE '2026-04-30') - d AS duration, nxt IS NOT NULL AS ended FROM r JOIN shoppers USING (customer_id) WHERE k = 1),
days AS (SELECT DISTINCT country, duration AS day FROM t WHERE ended),
c AS (SELECT days.country, day, count(*) AS at_risk, count(*) FILTER (WHERE ended AND duration = day) AS returned
      FROM days JOIN t ON t.country = days.country AND duration >= day GROUP BY ALL),
s AS (SELECT a.country, a.day, any_value(a.at_risk) AS at_risk, any_value(a.returned) AS returned, product(1 - b.returned / b.at_risk) AS not_returned,
             sum(CASE WHEN b.at_risk > b.returned THEN b.returned / (b.at_risk * (b.at_risk - b.returned)) END) AS v
      FROM c a JOIN c b ON a.country = b.country AND b.day <= a.day GROUP BY ALL)
SELECT country, CAST(day AS INTEGER) AS day, at_risk, returned, not_returned,
       CASE WHEN at_risk > returned THEN not_returned * sqrt(v) END AS std_error
FROM s
