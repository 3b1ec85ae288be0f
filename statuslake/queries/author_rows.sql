-- Original author of every retweet with an author, as a users row.
SELECT u.id_str AS id, u.name AS name, u.lang AS lang, u.verified AS is_verified, u.location AS location,
       u.time_zone AS time_zone, u.created_at AS created_at, u.description AS description,
       u.screen_name AS screen_name, u.geo_enabled AS geo_enabled, u.friends_count AS friends_count,
       u.profile_link_color AS profile_color, u.followers_count AS followers_count,
       u.favourites_count AS favourites_count, u.profile_background_color AS background_color,
       '2025-11-01_00-00-00' AS request_datetime
FROM (SELECT retweeted_status."user" AS u FROM statuses WHERE retweeted_status IS NOT NULL) t
WHERE u IS NOT NULL
