-- Per job and day: starts, ends, errors and elapsed seconds (end - start mod 86400).
WITH l AS (SELECT regexp_replace(line, '\s+$', '') AS t FROM run_log_lines),
m AS (SELECT regexp_extract(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> (.*)$', 1) AS job,
             TRY_CAST(regexp_extract(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> (.*)$', 2) AS DATE) AS collect_date,
             regexp_extract(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> (.*)$', 3) AS msg
      FROM l
      WHERE regexp_matches(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> (Time Start at \d{2}:\d{2}:\d{2}|Time End +at \d{2}:\d{2}:\d{2}|ERROR Collect Full Data \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|ERROR Spark to S3 at \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$')),
e AS (SELECT job, collect_date,
             CASE WHEN msg LIKE 'Time Start%' THEN 'start' WHEN msg LIKE 'Time End%' THEN 'end' ELSE 'error' END AS ev,
             CAST(substr(right(msg, 8), 1, 2) AS INTEGER) * 3600 + CAST(substr(right(msg, 8), 4, 2) AS INTEGER) * 60
             + CAST(substr(right(msg, 8), 7, 2) AS INTEGER) AS secs
      FROM m WHERE collect_date IS NOT NULL),
g AS (SELECT job, collect_date, count(*) FILTER (WHERE ev = 'start') AS starts, count(*) FILTER (WHERE ev = 'end') AS ends,
             count(*) FILTER (WHERE ev = 'error') AS errors, min(secs) FILTER (WHERE ev = 'start') AS s,
             min(secs) FILTER (WHERE ev = 'end') AS en
      FROM e GROUP BY 1, 2)
SELECT job, collect_date, starts, ends, errors,
       CASE WHEN starts = 1 AND ends = 1 THEN CAST(((en - s) % 86400 + 86400) % 86400 AS BIGINT) END AS elapsed_s
FROM g
