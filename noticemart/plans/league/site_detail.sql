-- Every site of every channel with its monthly measures and its folded name.
-- uses: hosting_sites_monthly, linking_sites_monthly, search_engines_monthly, named_sites
WITH stacked AS (
    SELECT * FROM hosting_sites_monthly
    UNION ALL BY NAME SELECT *, 'linkingsite' AS channel FROM linking_sites_monthly
    UNION ALL BY NAME SELECT *, 'searchengine' AS channel FROM search_engines_monthly
)
SELECT company_id, ym, d.channel, s.site, site_id,
       coalesce(COLUMNS(['infringing', 'views', 'estimated', 'duration', 'takedowns', 'takedown_minutes']), 0)
FROM stacked d JOIN named_sites s ON s.id = d.site_id
