WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE msg_id IS NOT NULL)
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS senders, CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers,
       count(*)::DOUBLE / nullif(count(DISTINCT user_id), 0) AS messages_per_sender
FROM m GROUP BY 1
