-- File-host downloads per month, with their twelve-month sums.
WITH months AS (
    SELECT v.company_id, date_trunc('month', report_at) AS first_day, site_id, title_id,
           coalesce(sum(if(report_at < DATE '2015-11-01', 5 * view_count, estimated_viewcount)), 0) AS downloads
    FROM daily_views v JOIN sites s ON s.id = v.site_id AND lower(s.website_type) = 'cyberlocker'
    WHERE title_id IS NOT NULL GROUP BY ALL
)
SELECT company_id, strftime(m.first_day, '%Y-%m') AS ym, site_id, title_id,
       if(m.first_day < DATE '2015-11-01', 'legacy', 'model') AS basis, m.downloads::DECIMAL(28, 8) AS estimated,
       sum(earlier.downloads)::DECIMAL(28, 8) AS estimated_12m
FROM months m JOIN months earlier USING (company_id, site_id, title_id)
WHERE earlier.first_day BETWEEN m.first_day - INTERVAL 11 MONTH AND m.first_day
GROUP BY ALL
