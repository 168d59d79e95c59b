-- The title dashboard's cells with removals, site labels and the newest traffic rank.
-- uses: title_dashboard_daily, removal_daily, named_sites, newest_ranks
WITH removals AS (
    SELECT company_id, report_day, site_id, title, sum(removed) AS removed, sum(removal_minutes) AS removal_minutes
    FROM removal_daily GROUP BY ALL
)
SELECT d.company_id, d.report_day, d.site_id, d.title, rtrim(lower(s.site_alias), ' ') AS site, s.channel,
       rtrim(lower(s.country_name), ' ') AS host_country, d.* EXCLUDE (company_id, report_day, site_id, title, tier),
       coalesce(r.removed, 0)::BIGINT AS removed, coalesce(r.removal_minutes, 0)::BIGINT AS removal_minutes,
       coalesce(n.site_rank, 0) AS site_rank, coalesce(nullif(n.top_country, ''), 'unknown') AS top_country
FROM title_dashboard_daily d
LEFT JOIN removals r USING (company_id, report_day, site_id, title)
JOIN named_sites s ON s.id = d.site_id AND s.country_name IS NOT NULL
LEFT JOIN newest_ranks n ON n.site_id = d.site_id
