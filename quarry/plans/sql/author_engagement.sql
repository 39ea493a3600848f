WITH ps AS (SELECT DISTINCT ON (post_id) * FROM posts WHERE post_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
e AS (
  SELECT ps.author_id, count(DISTINCT v.post_id) AS active_posts,
         count(*) FILTER (WHERE lower(trim(v.action)) = 'view') AS views,
         count(*) FILTER (WHERE lower(trim(v.action)) = 'like') AS likes,
         count(DISTINCT v.user_id) FILTER (WHERE lower(trim(v.action)) = 'view') AS reach
  FROM v JOIN ps USING (post_id) GROUP BY ps.author_id),
c AS (SELECT author_id, count(*) AS posts FROM ps GROUP BY author_id)
SELECT c.author_id, CAST(c.posts AS BIGINT) AS posts, CAST(coalesce(e.active_posts, 0) AS BIGINT) AS active_posts,
       CAST(coalesce(e.views, 0) AS BIGINT) AS views, CAST(coalesce(e.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(e.reach, 0) AS BIGINT) AS reach, e.likes::DOUBLE / nullif(e.views, 0) AS ctr
FROM c LEFT JOIN e ON c.author_id IS NOT DISTINCT FROM e.author_id
