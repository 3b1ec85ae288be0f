-- Per day and lower-cased tag: distinct statuses and list entries.
WITH t AS (SELECT collect_date, id_str, lower(h.text) AS tag
           FROM (SELECT collect_date, id_str, unnest(entities.hashtags) AS h FROM statuses) x WHERE h.text IS NOT NULL)
SELECT collect_date, tag, count(DISTINCT id_str) AS statuses, count(*) AS mentions FROM t GROUP BY 1, 2
