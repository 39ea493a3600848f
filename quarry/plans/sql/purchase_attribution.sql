WITH e AS (
  SELECT DISTINCT ON (event_id) *,
         CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS ok
  FROM site_events WHERE event_id IS NOT NULL),
p AS (
  SELECT event_id, user_id, ts, event_type, amount,
         CASE WHEN ok AND json_type(props, '$.ref') = 'VARCHAR' THEN props ->> '$.ref' END AS ref,
         CASE WHEN ok AND json_type(props, '$.campaign') = 'VARCHAR' THEN props ->> '$.campaign' END AS campaign
  FROM e),
credited AS (
  SELECT b.event_id, b.user_id, b.amount, t.ref, t.campaign
  FROM p b LEFT JOIN p t ON t.user_id = b.user_id AND t.event_type = 'page_view' AND t.ref <> 'direct' AND t.ts < b.ts
  WHERE b.event_type = 'purchase'
  QUALIFY row_number() OVER (PARTITION BY b.event_id ORDER BY t.ts DESC NULLS LAST, t.event_id DESC) = 1)
SELECT coalesce(ref, 'direct') AS ref, campaign, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount), 0)::DOUBLE / nullif((SELECT sum(amount) FROM credited), 0)::DOUBLE AS revenue_share
FROM credited GROUP BY 1, 2
