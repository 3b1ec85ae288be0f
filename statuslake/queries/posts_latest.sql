-- One row per referred post: latest counters, observations and span.
WITH o AS (SELECT CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS id,
                  collect_date,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status."user".id_str ELSE s."user".id_str END AS user_id,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.retweet_count ELSE retweet_count END AS rt,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.favorite_count ELSE favorite_count END AS fav
           FROM statuses s),
l AS (SELECT id, max(collect_date) AS last_collect_date, min(collect_date) AS first_collect_date, count(*) AS observations
      FROM o GROUP BY 1)
SELECT l.id, max(o.user_id) AS user_id, l.observations, l.first_collect_date, l.last_collect_date,
       max(o.rt) AS retweet_count, max(o.fav) AS fav_count
FROM l JOIN o ON o.id = l.id AND o.collect_date = l.last_collect_date
GROUP BY l.id, l.observations, l.first_collect_date, l.last_collect_date
