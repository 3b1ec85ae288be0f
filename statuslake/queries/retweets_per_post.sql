-- Per original post: retweet rows, distinct retweets and retweeters, and span.
SELECT retweeted_status.id_str AS post_id, count(*) AS retweet_rows, count(DISTINCT id_str) AS retweets,
       count(DISTINCT s."user".id_str) AS retweeters, min(collect_date) AS first_collect_date,
       max(collect_date) AS last_collect_date
FROM statuses s WHERE retweeted_status IS NOT NULL GROUP BY 1
