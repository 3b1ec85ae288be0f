-- Statuses whose referred post mentions 'veldra' as a whole word, any case.
SELECT id_str, collect_date, CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS post_id
FROM statuses
WHERE coalesce(regexp_matches(CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.full_text ELSE full_text END,
                              '(?i)(^|[^\p{L}\p{N}_])veldra($|[^\p{L}\p{N}_])'), false)
