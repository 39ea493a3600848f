WITH c AS (SELECT user_id, post_id, action, ts, received_at, os, app_version, count(*) AS copies
           FROM feed_actions GROUP BY ALL)
SELECT app_version, CAST(timezone('UTC', ts) AS DATE) AS event_date, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lower(trim(action)) IN ('view', 'like')) AS BIGINT) AS valid_actions,
       CAST(count(DISTINCT user_id) FILTER (WHERE lower(trim(action)) IN ('view', 'like')) AS BIGINT) AS users,
       coalesce(sum(copies) FILTER (WHERE NOT coalesce(lower(trim(action)) IN ('view', 'like'), false)), 0)::DOUBLE
         / sum(copies) AS malformed_share,
       sum(copies - 1)::DOUBLE / sum(copies) AS repeat_share,
       coalesce(sum(copies) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000), 0)::DOUBLE
         / sum(copies) AS late_share
FROM c GROUP BY 1, 2
