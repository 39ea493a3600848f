WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE msg_id IS NOT NULL AND user_id <> receiver_id),
r AS (
  SELECT a.msg_id, a.ts, (epoch_us(min(b.ts)) - epoch_us(a.ts))::DOUBLE / 1e6 AS secs
  FROM m a LEFT JOIN m b ON b.user_id = a.receiver_id AND b.receiver_id = a.user_id AND b.ts > a.ts
  GROUP BY a.msg_id, a.ts)
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(secs) AS BIGINT) AS replied, CAST(count(*) FILTER (WHERE secs <= 3600) AS BIGINT) AS replied_within,
       count(secs)::DOUBLE / count(*) AS reply_rate,
       (count(*) FILTER (WHERE secs <= 3600))::DOUBLE / count(*) AS reply_within_rate,
       quantile_cont(floor(secs), 0.5) AS median_reply_seconds
FROM r GROUP BY 1
