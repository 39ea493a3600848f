SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, ts, received_at, os, app_version,
       CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
