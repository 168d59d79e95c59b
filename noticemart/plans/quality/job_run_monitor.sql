-- Each job's last run of each day.
-- uses: inbox_lines
WITH runs AS (
    SELECT fields[1] AS job_name, try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS ended_at,
           TRY_CAST(fields[3] AS BIGINT) AS errors, fields[4] AS message
    FROM inbox_lines
    WHERE file_kind = 'run_log' AND len(fields) = 4 AND job_name <> '' AND regexp_full_match(fields[3], '[0-9]+')
      AND strftime(ended_at, '%Y-%m-%d %H:%M:%S') = fields[2]
)
SELECT job_name, ended_at::DATE AS run_day, count(*) OVER (PARTITION BY job_name, run_day) AS runs, ended_at, errors,
       message,
       errors > 0 OR message ILIKE '%error%' AND message NOT LIKE '%ERRORS: 0%' AS failed
FROM runs
QUALIFY row_number() OVER (PARTITION BY job_name, run_day ORDER BY ended_at DESC, errors DESC, message DESC) = 1
