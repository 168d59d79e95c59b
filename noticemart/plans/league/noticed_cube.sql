-- Noticed infringing units, views, estimates and claims per day, site and canonical title.
-- uses: hosted_units, named_titles, named_sites
WITH facts AS (
    SELECT company_id, (first_send_notice_date - INTERVAL 8 HOUR)::DATE AS report_day, site_id, title_id, channel,
           1 AS infringing, if(whole, clip_duration, 0) AS video_seconds, file_size AS file_bytes
    FROM hosted_units WHERE hide_flag = 2 AND count_send_notice > 0 AND first_send_notice_date IS NOT NULL
    UNION ALL BY NAME
    SELECT company_id, report_at AS report_day, site_id, title_id, channel,
           view_count AS reported_views, estimated_viewcount, cms_count, cms_views
    FROM daily_views v JOIN named_sites s ON s.id = v.site_id
    WHERE hide_flag = 2 AND channel IN ('ugc', 'hybrid', 'cyberlocker')
)
SELECT f.company_id, report_day, site_id, title, channel,
       coalesce(sum(COLUMNS(['infringing', 'video_seconds', 'file_bytes', 'reported_views'])), 0)::BIGINT,
       coalesce(sum(estimated_viewcount), 0)::DECIMAL(28, 8) AS estimated,
       coalesce(sum(COLUMNS(['cms_count', 'cms_views'])), 0)::BIGINT
FROM facts f JOIN named_titles t ON t.id = f.title_id
GROUP BY f.company_id, report_day, site_id, title, channel
