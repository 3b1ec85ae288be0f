-- Per acting account: statuses, retweets, originals, active days and span.
WITH a AS (SELECT s."user".id_str AS user_id, id_str, collect_date,
                  CASE WHEN retweeted_status IS NOT NULL THEN id_str END AS rt_id
           FROM statuses s WHERE s."user".id_str IS NOT NULL)
SELECT user_id, count(DISTINCT id_str) AS statuses, count(DISTINCT rt_id) AS retweets,
       count(DISTINCT id_str) - count(DISTINCT rt_id) AS originals, count(DISTINCT collect_date) AS active_days,
       min(collect_date) AS first_collect_date, max(collect_date) AS last_collect_date
FROM a GROUP BY 1
