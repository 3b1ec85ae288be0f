-- How many posts hold each word.
SELECT word, count(DISTINCT post_id) AS posts
FROM (
  SELECT CASE WHEN retweeted_status IS NULL THEN id_str ELSE retweeted_status.id_str END AS post_id,
         unnest(regexp_extract_all(lower(CASE WHEN retweeted_status IS NULL THEN full_text ELSE retweeted_status.full_text END),
                                   '[\p{L}\p{N}_]+')) AS word
  FROM statuses
)
WHERE post_id IS NOT NULL
GROUP BY word
