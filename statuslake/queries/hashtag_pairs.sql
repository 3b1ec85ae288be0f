-- Distinct statuses per unordered pair of different tags used together.
WITH t AS (SELECT DISTINCT id_str, lower(h.text) AS tag
           FROM (SELECT id_str, unnest(entities.hashtags) AS h FROM statuses) x WHERE h.text IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS statuses
FROM t a JOIN t b ON a.id_str = b.id_str AND a.tag COLLATE "C" < b.tag COLLATE "C"
GROUP BY 1, 2
