-- Per post and day: observations, largest counters and gain since the previous observed day.
WITH o AS (SELECT CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS post_id,
                  collect_date,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.retweet_count ELSE retweet_count END AS rt,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.favorite_count ELSE favorite_count END AS fav
           FROM statuses),
d AS (SELECT post_id, collect_date, count(*) AS observations, max(rt) AS retweet_count, max(fav) AS fav_count
      FROM o GROUP BY 1, 2)
SELECT *, retweet_count - lag(retweet_count) OVER (PARTITION BY post_id ORDER BY collect_date) AS retweet_gain FROM d
