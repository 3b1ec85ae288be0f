-- The retweets table plus the id of the embedded original post.
SELECT id_str AS post_id, s."user".id_str AS retweet_user_id, lang, favorited AS is_fav, source,
       favorite_count AS fav_counts, retweeted AS is_retweet, created_at, retweet_count,
       '2025-11-01_00-00-00' AS request_datetime, retweeted_status.id_str AS original_post_id
FROM statuses s
