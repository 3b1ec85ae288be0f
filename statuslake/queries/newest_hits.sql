-- Stored statuses that the newest searches returned.
SELECT id_str, collect_date, created_at, retweet_count, favorite_count
FROM statuses
WHERE CAST(id_str AS HUGEINT) IN (
  SELECT CAST(id_str AS HUGEINT) FROM search_hits WHERE searched_at = (SELECT max(searched_at) FROM search_hits)
)
