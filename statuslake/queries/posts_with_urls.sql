-- Posts rows with at least one link.
WITH p AS (SELECT CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS id,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status."user".id_str ELSE s."user".id_str END AS user_id,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.entities.urls ELSE entities.urls END AS urls
           FROM statuses s)
SELECT id, user_id, array_to_string(list_transform(urls, lambda u: u.url), ', ') AS urls FROM p WHERE len(urls) > 0
