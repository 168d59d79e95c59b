-- View totals per site and day over the deliveries that came in time.
SELECT company_id, site_id, report_at AS report_day, count(*) AS deliveries,
       coalesce(sum(view_count), 0)::BIGINT AS reported_views,
       coalesce(sum(view_count) FILTER (hide_flag = 2), 0)::BIGINT AS infringing_views
FROM daily_views WHERE match_id IS NOT NULL AND site_id IS NOT NULL AND loaded_at::DATE <= report_at + 10
GROUP BY ALL
