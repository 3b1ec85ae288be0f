-- Distinct posts and referring rows per place name of the referred post.
WITH p AS (SELECT CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.place.full_name ELSE place.full_name END AS place,
                  CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END AS post_id
           FROM statuses)
SELECT place, count(DISTINCT post_id) AS posts, count(*) AS rows FROM p WHERE place IS NOT NULL GROUP BY 1
