WITH tags AS (
  SELECT DISTINCT collect_date, id_str, lower(h.text) AS tag
  FROM (SELECT collect_date, id_str, unnest(entities.hashtags) AS h FROM statuses)
  WHERE h.text IS NOT NULL
), counts AS (
  SELECT collect_date, tag, count(*) AS n FROM tags GROUP BY ALL
), days AS (
  SELECT collect_date, lag(collect_date) OVER (ORDER BY collect_date) AS before
  FROM (SELECT DISTINCT collect_date FROM statuses)
)
SELECT d.collect_date, t.tag, coalesce(a.n, 0) AS statuses, coalesce(b.n, 0) AS previous_statuses,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS change
FROM days d
CROSS JOIN (SELECT DISTINCT tag FROM counts) t
LEFT JOIN counts a ON a.collect_date = d.collect_date AND a.tag = t.tag
LEFT JOIN counts b ON b.collect_date = d.before AND b.tag = t.tag
WHERE d.before IS NOT NULL AND coalesce(a.n, b.n) IS NOT NULL
