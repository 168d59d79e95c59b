-- Removals per found day and removal day, with the site dashboard's labels.
-- uses: removal_daily, named_sites
SELECT company_id, report_day, takeoff_day, site_id, title, rtrim(lower(s.site_alias), ' ') AS site, s.channel,
       rtrim(lower(s.country_name), ' ') AS host_country, removed, removal_minutes
FROM removal_daily r JOIN named_sites s ON s.id = r.site_id AND s.country_name IS NOT NULL
