-- Acting user of every status with a user, as a users row.
SELECT s."user".id_str AS id, s."user".name AS name, s."user".lang AS lang, s."user".verified AS is_verified,
       s."user".location AS location, s."user".time_zone AS time_zone, s."user".created_at AS created_at,
       s."user".description AS description, s."user".screen_name AS screen_name,
       s."user".geo_enabled AS geo_enabled, s."user".friends_count AS friends_count,
       s."user".profile_link_color AS profile_color, s."user".followers_count AS followers_count,
       s."user".favourites_count AS favourites_count, s."user".profile_background_color AS background_color,
       '2025-11-01_00-00-00' AS request_datetime
FROM statuses s
WHERE s."user" IS NOT NULL
