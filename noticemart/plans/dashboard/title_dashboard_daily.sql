-- Matches, views and claims per day, site and canonical title.
-- uses: match_daily, named_titles
WITH feeds AS (
    SELECT m.*, t.title FROM match_daily m JOIN named_titles t ON t.id = m.title_id
    UNION ALL BY NAME
    SELECT v.company_id, v.report_at AS report_day, v.site_id, t.title,
           if(match_id IS NOT NULL, view_count, 0) AS reported_views,
           if(match_id IS NOT NULL AND hide_flag = 2, view_count, 0) AS infringing_views,
           if(match_id IS NULL, cms_count, 0) AS cms_count, if(match_id IS NULL, cms_views, 0) AS cms_views
    FROM daily_views v
    JOIN sites s ON s.id = v.site_id AND lower(s.website_type) = 'ugc'
    JOIN named_titles t ON t.id = v.title_id AND t.company_id = v.company_id
)
SELECT company_id, report_day, site_id, title, coalesce(min(tier), 'unknown') AS tier,
       coalesce(sum(COLUMNS(['matched', 'infringing', 'matched_sized', 'infringing_sized'])), 0)::BIGINT,
       coalesce(sum(COLUMNS(['size_sum', 'infringing_size_sum'])), 0),
       coalesce(sum(COLUMNS(['reported_views', 'infringing_views', 'cms_count', 'cms_views'])), 0)::BIGINT
FROM feeds GROUP BY company_id, report_day, site_id, title
