-- The title catalogue by tracking state on the first of each month.
SELECT company_id, taken_at::DATE AS as_of, rtrim(lower(coalesce(t.meta_type, 'unknown')), ' ') AS meta_type,
       rtrim(lower(coalesce(meta_title, 'unknown')), ' ') AS title,
       rtrim(lower(coalesce(priority_type, 'unknown')), ' ') AS tier,
       CASE WHEN is_valid = 'delete' THEN 'Deleted'
            WHEN tracking_setting_id = 0 OR stop_at + INTERVAL 1 DAY <= taken_at THEN 'Inactive'
            WHEN start_at > taken_at THEN 'Requested' ELSE 'Active' END AS status,
       coalesce(strftime(release_date, '%Y-%m-%d'), '-') AS released, count(*) AS title_count,
       (max(coalesce(stop_at, taken_at))::DATE - min(start_at)::DATE)::INT AS days_tracked
FROM titles t, generate_series(DATE '2015-04-01', DATE '2016-06-01', INTERVAL 1 MONTH) AS snapshots(taken_at)
GROUP BY ALL
