-- Each delivered view count and each noticed peer with the consumption it stands for.
-- uses: named_titles, named_sites
SELECT v.company_id, strftime(report_at, '%Y-%m') AS ym, channel, title,
       if(channel = 'ugc', coalesce(view_count, 0) + coalesce(cms_views, 0), 0) AS reported_views,
       CASE WHEN channel <> 'cyberlocker' THEN coalesce(view_count, 0) + coalesce(cms_views,
           0) + coalesce(estimated_viewcount, 0)
            WHEN report_at < DATE '2015-11-01' THEN 5 * coalesce(view_count, 0)
            ELSE coalesce(estimated_viewcount, 0) END AS estimated
FROM daily_views v JOIN named_titles t ON t.id = v.title_id JOIN named_sites s ON s.id = v.site_id
WHERE hide_flag = 2 AND channel IN ('ugc', 'hybrid', 'cyberlocker')
UNION ALL
SELECT p.company_id, strftime(first_notice_send_time - INTERVAL 8 HOUR, '%Y-%m'), 'p2p', coalesce(title, 'unknown'), 0,
       0.8
FROM p2p_sightings p LEFT JOIN named_titles t ON t.id = p.title_id
WHERE first_notice_send_time IS NOT NULL
