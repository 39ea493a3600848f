WITH k AS (
  SELECT *, lower(trim(grp)) AS variant FROM exposures
  WHERE (lower(trim(grp)) = 'control' AND landing_page = 'old_page') OR (lower(trim(grp)) = 'treatment' AND landing_page = 'new_page')),
units AS (SELECT user_id, min(variant) AS variant, min(exposed_at) AS exposed_at FROM k GROUP BY user_id HAVING count(DISTINCT variant) = 1),
u AS (
  SELECT variant, exposed_at + INTERVAL 48 HOUR AS entered,
         EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = units.user_id AND e.event_type = 'purchase'
                 AND e.ts >= exposed_at AND e.ts < exposed_at + INTERVAL 48 HOUR) AS converted FROM units),
looks AS (
  SELECT unnest(generate_series(date_trunc('hour', min(entered) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
                                date_trunc('hour', max(entered) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS look_at FROM u),
c AS (
  SELECT look_at, count(*) FILTER (WHERE variant = 'control') AS n_control, count(*) FILTER (WHERE variant = 'treatment') AS n_treatment,
         count(*) FILTER (WHERE variant = 'control' AND converted) AS conv_control,
         count(*) FILTER (WHERE variant = 'treatment' AND converted) AS conv_treatment
  FROM looks JOIN u ON entered <= look_at GROUP BY look_at),
d AS (
  SELECT *, CASE WHEN n_control > 0 AND n_treatment > 0 THEN conv_treatment / n_treatment - conv_control / n_control END AS diff,
         CASE WHEN n_control > 0 AND n_treatment > 0 THEN (conv_control + conv_treatment) / (n_control + n_treatment)
              * (1 - (conv_control + conv_treatment) / (n_control + n_treatment)) * (1 / n_control + 1 / n_treatment) END AS v FROM c),
r AS (SELECT *, CASE WHEN v > 0 THEN sqrt(v / (v + 0.0025)) * exp(0.0025 * diff * diff / (2 * v * (v + 0.0025))) ELSE 1 END AS ratio FROM d)
SELECT look_at, n_control, n_treatment, conv_control, conv_treatment, diff,
       1 / greatest(1, max(ratio) OVER (ORDER BY look_at)) AS p_value,
       1 / greatest(1, max(ratio) OVER (ORDER BY look_at)) < 0.05 AS may_stop
FROM r
