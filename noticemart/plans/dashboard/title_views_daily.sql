-- Views on video sites per day, site and title id, as a first run leaves them.
SELECT v.company_id, report_at AS report_day, site_id, title_id, coalesce(sum(view_count), 0)::BIGINT AS reported_views,
       coalesce(sum(view_count) FILTER (hide_flag = 2), 0)::BIGINT AS infringing_views,
       report_at > (SELECT max(report_at) - 10 FROM daily_views) AS restated
FROM daily_views v JOIN sites s ON s.id = v.site_id AND lower(s.website_type) = 'ugc'
WHERE match_id IS NOT NULL AND title_id IS NOT NULL
GROUP BY v.company_id, report_at, site_id, title_id
