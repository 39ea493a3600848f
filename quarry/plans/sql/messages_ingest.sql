SELECT msg_id, user_id, receiver_id, ts, received_at, os, chars, user_id = receiver_id AS is_self,
       CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM (SELECT DISTINCT ON (msg_id) * FROM messages
      WHERE msg_id IS NOT NULL AND user_id IS NOT NULL AND receiver_id IS NOT NULL AND ts IS NOT NULL)
