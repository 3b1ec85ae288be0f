-- Every status's own level, retweet or not.
SELECT id_str AS post_id, s."user".id_str AS retweet_user_id, lang, favorited AS is_fav, source,
       favorite_count AS fav_counts, retweeted AS is_retweet, created_at, retweet_count,
       '2025-11-01_00-00-00' AS request_datetime
FROM statuses s
