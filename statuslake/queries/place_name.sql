-- Place name of the referred post, 'None' when missing.
SELECT id_str,
       coalesce(CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.place.full_name ELSE place.full_name END,
                'None') AS place
FROM statuses
