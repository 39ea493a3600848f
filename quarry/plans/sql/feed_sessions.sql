WITH v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
g AS (
  SELECT user_id, ts, lower(trim(action)) AS act,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM v),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE act = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE act = 'like') AS BIGINT) AS likes,
       (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE / 1e6 AS duration_seconds
FROM s GROUP BY user_id, sid
