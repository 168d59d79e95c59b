-- Reported clips, removals by month end and views on the closely watched sites.
-- uses: named_sites
WITH clips AS (
    SELECT m.*, s.site, strftime(first_send_notice_date - INTERVAL 7 HOUR, '%Y-%m') AS ym
    FROM matched_videos m JOIN named_sites s ON s.id = m.site_id
    WHERE hide_flag = 2 AND is_focus AND first_send_notice_date IS NOT NULL
)
SELECT company_id, ym, site_id, coalesce(lower(clips.content_type), 'unknown') AS content_type, site,
       count(*) AS reported,
       count(*) FILTER (strftime(takeoff_time - INTERVAL 7 HOUR, '%Y-%m') <= ym) AS removed,
       coalesce(sum(view_count), 0)::BIGINT AS views
FROM clips GROUP BY ALL
