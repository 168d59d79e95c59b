-- Rows and control total of each report of the closed month, per tenant.
-- uses: takedown_adjustment, site_league_yearly, torrent_leagues, provider_leagues, title_leagues
-- uses: top_consumption, estimated_summary_monthly
WITH reports AS (
    SELECT 'site_league_monthly' AS report, company_id, ym, infringing AS measure FROM takedown_adjustment
    UNION ALL SELECT 'takedown_adjustment', company_id, ym, takedowns FROM takedown_adjustment
    UNION ALL SELECT 'site_league_yearly', company_id, ym, infringing FROM site_league_yearly
    UNION ALL SELECT 'torrent_hosts_' || if(months = 1, 'monthly', 'yearly'), company_id, ym, hashes
    FROM torrent_leagues
    UNION ALL SELECT 'isp_league_' || if(months = 1, 'monthly', 'yearly'), company_id, ym, ips FROM provider_leagues
    UNION ALL SELECT 'title_league_' || if(months = 1, 'monthly', 'yearly'), company_id, ym, infringing
    FROM title_leagues
    UNION ALL SELECT 'top_consumption', company_id, ym, consumption FROM top_consumption
    UNION ALL SELECT 'estimated_summary_monthly', company_id, ym, estimated FROM estimated_summary_monthly
)
SELECT report, company_id, count(*) AS row_count, sum(measure)::DOUBLE AS total
FROM reports WHERE ym = '2016-05' GROUP BY ALL
