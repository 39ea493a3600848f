WITH v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like'))
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'like') AS BIGINT) AS likes,
       (count(*) FILTER (WHERE lower(trim(action)) = 'like'))::DOUBLE
         / nullif(count(*) FILTER (WHERE lower(trim(action)) = 'view'), 0) AS ctr
FROM v GROUP BY 1
