-- The last day that each table has for each tenant.
WITH days AS (
    SELECT company_id, 'matched_videos' AS table_name, created_at::DATE AS row_day FROM matched_videos
    UNION SELECT company_id, 'link_urls', created_at::DATE FROM link_urls
    UNION SELECT company_id, 'search_hits', created_at::DATE FROM search_hits
    UNION SELECT company_id, 'notice_items', created_at::DATE FROM notice_items
    UNION SELECT company_id, 'p2p_sightings', created_at::DATE FROM p2p_sightings
    UNION SELECT company_id, 'view_history', created_at::DATE FROM view_history
    UNION SELECT company_id, 'daily_views', report_at FROM daily_views
), expected AS (
    SELECT DISTINCT company_id, unnest(['matched_videos', 'link_urls', 'search_hits', 'notice_items', 'p2p_sightings',
                                        'view_history', 'daily_views']) AS table_name
    FROM titles
), checked AS (
    SELECT company_id, table_name, max(row_day) FILTER (row_day < DATE '2016-06-06') AS last_day,
           (DATE '2016-06-05' - last_day)::INT AS days_behind, coalesce(days_behind = 0, false) AS fresh
    FROM expected LEFT JOIN days USING (company_id, table_name) GROUP BY company_id, table_name
)
SELECT *, bool_and(fresh) OVER (PARTITION BY company_id) AS all_fresh FROM checked
