-- Per day, the ten posts retweeted by the most distinct statuses.
WITH c AS (SELECT collect_date, retweeted_status.id_str AS post_id, count(DISTINCT id_str) AS retweets
           FROM statuses WHERE retweeted_status IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY collect_date ORDER BY retweets DESC,
                                   TRY_CAST(post_id AS DECIMAL(20,0)) ASC) AS rank FROM c)
SELECT collect_date, CAST(rank AS INTEGER) AS rank, post_id, retweets FROM r WHERE rank <= 10
