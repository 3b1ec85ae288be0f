-- Ten tags used by the most distinct statuses each day.
WITH t AS (SELECT collect_date, id_str, lower(h.text) AS tag
           FROM (SELECT collect_date, id_str, unnest(entities.hashtags) AS h FROM statuses) x WHERE h.text IS NOT NULL),
c AS (SELECT collect_date, tag, count(DISTINCT id_str) AS statuses FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY collect_date ORDER BY statuses DESC, tag COLLATE "C" ASC) AS rank FROM c)
SELECT collect_date, CAST(rank AS INTEGER) AS rank, tag, statuses FROM r WHERE rank <= 10
