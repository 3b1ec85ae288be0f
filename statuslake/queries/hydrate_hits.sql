-- One row per distinct hit: found when the archive holds the id (as a number); created_at of the
-- copy collected last on or before the hit's day, else the earliest copy.
WITH h AS (SELECT DISTINCT collect_date, id_str,
                  coalesce(CAST(TRY_CAST(id_str AS DECIMAL(20,0)) AS VARCHAR), id_str) AS key FROM search_hits),
s AS (SELECT DISTINCT coalesce(CAST(TRY_CAST(id_str AS DECIMAL(20,0)) AS VARCHAR), id_str) AS key,
             collect_date AS d, created_at FROM statuses),
c AS (SELECT h.collect_date, h.id_str, s.d, s.created_at,
             row_number() OVER (PARTITION BY h.collect_date, h.id_str
                                ORDER BY (s.d <= h.collect_date) DESC NULLS LAST,
                                         CASE WHEN s.d <= h.collect_date THEN s.d END DESC NULLS LAST, s.d ASC,
                                         s.created_at DESC NULLS LAST) AS rn
      FROM h LEFT JOIN s ON s.key = h.key)
SELECT collect_date, id_str, d IS NOT NULL AS found, created_at FROM c WHERE rn = 1
