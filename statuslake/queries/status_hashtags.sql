-- Outer hashtags, one row per list entry with its 0-based position.
SELECT id_str AS post_id, collect_date, CAST(i - 1 AS INTEGER) AS pos, entities.hashtags[i].text AS hashtag
FROM statuses, range(1, len(entities.hashtags) + 1) r(i)
WHERE len(entities.hashtags) > 0
