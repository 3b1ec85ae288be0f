-- Days of 2025-09-01..2025-10-30 on which a job never logged a start.
WITH l AS (SELECT regexp_replace(line, '\s+$', '') AS t FROM run_log_lines),
m AS (SELECT regexp_extract(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> ', 1) AS job,
             TRY_CAST(regexp_extract(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> ', 2) AS DATE) AS d,
             regexp_matches(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> Time Start at \d{2}:\d{2}:\d{2}$') AS is_start
      FROM l
      WHERE regexp_matches(t, '^\[ (.+?) \] \[(\d{4}-\d{2}-\d{2})\] -> (Time Start at \d{2}:\d{2}:\d{2}|Time End +at \d{2}:\d{2}:\d{2}|ERROR Collect Full Data \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|ERROR Spark to S3 at \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$')),
jobs AS (SELECT DISTINCT job FROM m WHERE d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2025-10-30', INTERVAL 1 DAY)) AS DATE) AS collect_date)
SELECT j.job, days.collect_date FROM jobs j, days
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.is_start AND m.job = j.job AND m.d = days.collect_date)
