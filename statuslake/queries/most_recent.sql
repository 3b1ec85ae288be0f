-- The 100 most recently posted distinct statuses, newest first, ties by larger id.
WITH d AS (SELECT DISTINCT id_str, created_at, try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS ts
           FROM statuses),
r AS (SELECT *, row_number() OVER (ORDER BY ts DESC, TRY_CAST(id_str AS DECIMAL(20,0)) DESC) AS rank
      FROM d WHERE ts IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, id_str, created_at FROM r WHERE rank <= 100
