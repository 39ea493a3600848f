WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE msg_id IS NOT NULL AND user_id <> receiver_id),
r AS (
  SELECT a.msg_id, min(b.ts) AS replied_at
  FROM m a LEFT JOIN m b ON b.user_id = a.receiver_id AND b.receiver_id = a.user_id AND b.ts > a.ts
  GROUP BY a.msg_id)
SELECT m.msg_id, m.user_id, m.receiver_id, m.ts, r.replied_at,
       (epoch_us(r.replied_at) - epoch_us(m.ts))::DOUBLE / 1e6 AS reply_seconds
FROM m JOIN r USING (msg_id)
