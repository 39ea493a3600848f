WITH v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
p AS (
  SELECT post_id,
         CAST(count(*) FILTER (WHERE lower(trim(action)) = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE lower(trim(action)) = 'like') AS BIGINT) AS likes,
         CAST(count(DISTINCT user_id) FILTER (WHERE lower(trim(action)) = 'view') AS BIGINT) AS reach
  FROM v GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank, post_id, views, likes, reach,
       likes::DOUBLE / nullif(views, 0) AS ctr
FROM p ORDER BY views DESC, post_id LIMIT 10
