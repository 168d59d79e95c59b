-- Every first- and second-tier title per month, with its clips on video sites.
-- uses: video_site_clips, closed_months, named_titles
WITH listed AS (
    SELECT id, company_id, ym, own_title AS title, coalesce(lower(t.meta_type), 'unknown') AS meta_type,
           lower(priority_type) AS tier,
           coalesce(tracking_setting_id > 0 AND start_at <= first_day + INTERVAL 1 MONTH, false) AS is_active
    FROM named_titles t, closed_months WHERE lower(priority_type) IN ('tier 1', 'tier 2')
)
SELECT l.* EXCLUDE (id), count(*) FILTER (is_reported AND meta_type IN ('movie', 'tv')) AS reported,
       count(*) FILTER (is_removed AND meta_type IN ('movie', 'tv')) AS removed
FROM listed l LEFT JOIN video_site_clips c ON c.title_id = l.id AND c.company_id = l.company_id AND c.ym = l.ym
GROUP BY ALL
