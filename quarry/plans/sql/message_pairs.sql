WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE msg_id IS NOT NULL AND user_id <> receiver_id)
SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
       CAST(count(*) FILTER (WHERE user_id < receiver_id) AS BIGINT) AS a_to_b,
       CAST(count(*) FILTER (WHERE user_id > receiver_id) AS BIGINT) AS b_to_a,
       count(*) FILTER (WHERE user_id < receiver_id) > 0 AND count(*) FILTER (WHERE user_id > receiver_id) > 0 AS mutual,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY 1, 2
