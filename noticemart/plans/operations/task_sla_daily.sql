-- Daily service levels per data centre and account.
SELECT data_center, account_id, created_at::DATE AS report_day, count(*) AS submitted,
       count(*) FILTER (lower(task_status) IN ('query_success', 'query_failed')) AS finished,
       count(*) FILTER (lower(task_status) = 'query_failed') AS failed, submitted - finished AS pending,
       count(*) FILTER (len(task_results) > 0) AS matched, count(*) FILTER (fetch_time IS NULL) AS no_result,
       avg(coalesce(clip_duration, 0)) AS mean_duration,
       coalesce(avg(coalesce(epoch(end_query_time - created_at), 0)) FILTER (query_count = 1), 0) AS mean_response,
       count(*) FILTER (lower(task_status) IN ('new', 'query')
           AND epoch(TIMESTAMP '2016-06-06 12:00:00' - created_at) > 10800)
           + count(*) FILTER (epoch(end_query_time - created_at) > 10800) AS abnormal
FROM query_tasks WHERE created_at IS NOT NULL GROUP BY data_center, account_id, report_day
