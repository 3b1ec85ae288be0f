-- The post each status refers to.
SELECT id_str, collect_date, retweeted_status IS NOT NULL AS is_rt,
       CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS post_id,
       CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status."user".id_str ELSE s."user".id_str END AS post_user_id
FROM statuses s
