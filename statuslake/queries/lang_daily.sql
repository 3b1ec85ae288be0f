-- Rows and distinct statuses per day and stored language.
SELECT collect_date, lang, count(*) AS rows, count(DISTINCT id_str) AS statuses FROM statuses GROUP BY 1, 2
