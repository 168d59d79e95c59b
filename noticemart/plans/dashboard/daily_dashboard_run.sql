-- Rows, days and control total of each dashboard stage per tenant.
-- uses: match_daily, removal_daily, title_dashboard_daily, site_dashboard_daily
-- uses: isp_daily, country_daily, removal_rate_violations
WITH stages AS (
    SELECT 'match_daily' AS stage, company_id, report_day, matched AS measure FROM match_daily
    UNION ALL SELECT 'removal_daily', company_id, report_day, removed FROM removal_daily
    UNION ALL SELECT 'title_dashboard_daily', company_id, report_day, matched FROM title_dashboard_daily
    UNION ALL SELECT 'site_dashboard_daily', company_id, report_day, matched FROM site_dashboard_daily
    UNION ALL SELECT 'isp_daily', company_id, report_day, ips FROM isp_daily
    UNION ALL SELECT 'country_daily', company_id, report_day, matched FROM country_daily
    UNION ALL SELECT 'removal_rate_violations', company_id, report_day, removed FROM removal_rate_violations
)
SELECT stage, company_id, count(*) AS row_count, min(report_day) AS first_day, max(report_day) AS last_day,
       sum(measure)::BIGINT AS total
FROM stages GROUP BY ALL
