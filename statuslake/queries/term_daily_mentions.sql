-- Per day and watched term: matching rows, distinct statuses and referred posts.
WITH p AS (SELECT collect_date, id_str,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS post_id,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.full_text ELSE full_text END AS text
           FROM statuses),
terms AS (SELECT unnest(['veldra', 'orbita', 'maréa', 'kintu']) AS term)
SELECT collect_date, term, count(*) AS rows, count(DISTINCT id_str) AS statuses, count(DISTINCT post_id) AS posts
FROM p JOIN terms ON regexp_matches(p.text, '(?i)(^|[^\p{L}\p{N}_])' || term || '($|[^\p{L}\p{N}_])')
GROUP BY 1, 2
