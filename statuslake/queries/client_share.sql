-- Rows per day and client (anchor text of the source link), with the share of the day.
WITH c AS (SELECT collect_date,
                  CASE WHEN regexp_matches(source, '(?s)^<a\s[^>]*>(.*)</a>$')
                       THEN regexp_extract(source, '(?s)^<a\s[^>]*>(.*)</a>$', 1) ELSE source END AS client
           FROM statuses),
g AS (SELECT collect_date, client, count(*) AS rows FROM c GROUP BY 1, 2)
SELECT collect_date, client, rows, rows / sum(rows) OVER (PARTITION BY collect_date) AS share FROM g
