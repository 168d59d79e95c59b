-- Hosted copies beside peers outside the alert scheme, per day, country and title.
-- uses: site_dashboard_daily, isp_daily
WITH hosted AS (
    SELECT company_id, report_day, host_country AS country, title,
           sum(matched + cms_count) AS matched, sum(infringing + cms_count) AS infringing
    FROM site_dashboard_daily GROUP BY ALL
), shared AS (
    SELECT company_id, report_day, country, title,
           sum(ips) FILTER (NOT noticed) AS all_ips, sum(ips) FILTER (noticed) AS noticed_ips
    FROM isp_daily WHERE NOT is_cas GROUP BY ALL
)
SELECT company_id, report_day, country, title,
       coalesce(COLUMNS(['matched', 'infringing', 'all_ips', 'noticed_ips']), 0)::BIGINT
FROM hosted FULL JOIN shared USING (company_id, report_day, country, title)
