-- posts: one row per status, read from the post it refers to (the embedded original of a retweet).
WITH p AS (
  SELECT CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status
              ELSE {'id_str': id_str, 'user': s."user", 'full_text': full_text, 'source': source, 'place': place,
                    'geo': geo, 'coordinates': coordinates, 'contributors': contributors,
                    'retweet_count': retweet_count, 'favorite_count': favorite_count,
                    'is_quote_status': is_quote_status, 'entities': entities} END AS p
  FROM statuses s
)
SELECT p.id_str AS id, p."user".id_str AS user_id, p.geo AS geo, p.full_text AS text,
       coalesce(p.place.full_name, 'None') AS place, p.source AS source, p.coordinates AS coordinates,
       p.contributors AS contributors, p.retweet_count AS retweet_count, p.favorite_count AS fav_count,
       p.is_quote_status AS is_quote,
       CASE WHEN len(p.entities.urls) > 0 THEN array_to_string(list_transform(p.entities.urls, lambda u: u.url), ', ')
            ELSE 'None' END AS urls,
       '2025-11-01_00-00-00' AS request_datetime
FROM p
