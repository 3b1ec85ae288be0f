-- Statuses in which an account retweets its own post.
SELECT id_str, collect_date, s."user".id_str AS user_id, retweeted_status.id_str AS post_id
FROM statuses s
WHERE s."user".id_str IS NOT NULL AND retweeted_status."user".id_str IS NOT NULL
  AND s."user".id_str = retweeted_status."user".id_str
