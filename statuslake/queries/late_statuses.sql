-- Per collect day: timed distinct statuses, late ones (lag >= 2 days) and the largest lag.
WITH p AS (SELECT collect_date, id_str,
                  max(CAST(timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS DATE)) AS created_day
           FROM statuses GROUP BY 1, 2)
SELECT collect_date, count(*) AS timed, count(*) FILTER (WHERE collect_date - created_day >= 2) AS late,
       CAST(max(collect_date - created_day) AS INTEGER) AS max_lag
FROM p WHERE created_day IS NOT NULL GROUP BY 1
