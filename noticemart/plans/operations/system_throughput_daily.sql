-- Media seconds per query second, and matches found, per day.
WITH speeds AS (
    SELECT end_query_time::DATE AS report_day, data_center, account,
           coalesce(sum(clip_duration), 0)::BIGINT AS media_seconds,
           coalesce(sum(date_sub('second', created_at, end_query_time)), 0)::BIGINT AS query_seconds
    FROM (SELECT *, unnest([account_id::TEXT, 'all']) AS account FROM query_tasks) WHERE end_query_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, media_seconds / nullif(query_seconds, 0) AS speed,
       (SELECT count(*) FROM matched_videos WHERE created_at::DATE = report_day) AS matches_found
FROM speeds
