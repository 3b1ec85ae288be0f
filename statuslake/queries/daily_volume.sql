-- Per day: rows, distinct statuses, retweet rows, distinct actors and referred posts.
SELECT collect_date, count(*) AS rows, count(DISTINCT id_str) AS statuses,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS retweets,
       count(DISTINCT s."user".id_str) AS actors,
       count(DISTINCT CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END) AS posts
FROM statuses s GROUP BY 1
