WITH v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) = 'view'),
p AS (SELECT post_id, count(*) AS views FROM v GROUP BY post_id),
t AS (SELECT count(*) AS total FROM v)
SELECT post_id, CAST(views AS BIGINT) AS approx_views, views::DOUBLE / total AS approx_share
FROM p, t WHERE views::DOUBLE / total >= 0.01
