-- Queries and recognised works per month and account.
WITH events AS (
    SELECT account_id, created_at, NULL AS content_type, true AS is_query FROM query_tasks
    UNION ALL
    SELECT account_id, result.created_at, lower(result.content_type), false
    FROM (SELECT account_id, unnest(task_results) AS result FROM query_tasks)
    WHERE lower(result.content_type) IN ('tv', 'movie')
)
SELECT strftime(created_at, '%Y-%m') AS ym, account, count(*) FILTER (is_query) AS queries,
       count(*) FILTER (content_type = 'tv') AS tv_matches, count(*) FILTER (content_type = 'movie') AS movie_matches
FROM (SELECT *, unnest([account_id::TEXT, 'all']) AS account FROM events) WHERE created_at IS NOT NULL GROUP BY ALL
