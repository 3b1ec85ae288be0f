-- One row per status id: latest collect day, that day's largest counters, and all copies.
WITH k AS (SELECT *, coalesce(CAST(TRY_CAST(id_str AS DECIMAL(20,0)) AS VARCHAR), id_str) AS key FROM statuses),
l AS (SELECT key, max(collect_date) AS collect_date, count(*) AS copies FROM k GROUP BY 1)
SELECT min(k.id_str) AS id_str, l.collect_date, max(k.retweet_count) AS retweet_count,
       max(k.favorite_count) AS favorite_count, l.copies
FROM l JOIN k ON k.key = l.key AND k.collect_date = l.collect_date
GROUP BY l.key, l.collect_date, l.copies
