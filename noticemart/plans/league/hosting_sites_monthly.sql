-- The six league measures of each hosting site and month.
-- uses: noticed_cube, enforced_matches, named_sites
WITH months AS (
    SELECT company_id, strftime(report_day, '%Y-%m') AS ym, site_id, channel,
           sum(infringing + cms_count) AS infringing, sum(reported_views + cms_views) AS views,
           sum(reported_views + cms_views + estimated) AS estimated,
           sum(if(infringing = 0, 0, video_seconds * (1 + cms_count / infringing))) AS duration
    FROM noticed_cube WHERE channel <> 'cyberlocker' GROUP BY ALL
    UNION ALL
    SELECT company_id, strftime(report_day, '%Y-%m'), site_id, channel, sum(infringing), 0,
           sum(if(report_day < DATE '2015-11-01', 5 * reported_views, estimated)), sum(file_bytes)
    FROM noticed_cube WHERE channel = 'cyberlocker' GROUP BY ALL
), removals AS (
    SELECT m.company_id, m.ym, m.site_id, count(*) AS takedowns, sum(removal_minutes) AS takedown_minutes
    FROM enforced_matches m
    JOIN named_sites s ON s.id = m.site_id
    LEFT JOIN file_items f ON f.file_id = if(s.channel = 'cyberlocker', m.file_id, NULL)
    WHERE m.takeoff_time IS NOT NULL AND (s.channel <> 'cyberlocker' OR f.id IS NOT NULL)
    GROUP BY ALL
)
SELECT company_id, ym, site_id, channel, infringing::BIGINT AS infringing, views::BIGINT AS views,
       estimated::DECIMAL(28, 8) AS estimated, duration::DOUBLE AS duration,
       coalesce(takedowns, 0) AS takedowns, coalesce(takedown_minutes, 0)::BIGINT AS takedown_minutes
FROM months LEFT JOIN removals USING (company_id, ym, site_id)
