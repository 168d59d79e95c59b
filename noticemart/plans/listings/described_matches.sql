-- Matches with their status, their site's channel and their title's name and tracking lists.
SELECT m.*, lower(s.website_type) AS channel, t.meta_title, t.tracking_lists,
       CASE WHEN takeoff_time IS NOT NULL THEN 'Removed'
            WHEN count_send_notice = 0 AND is_in_takedown_queue = 'false' THEN 'Active'
            WHEN count_send_notice > 0 THEN 'sent-Not Removed' WHEN is_in_takedown_queue = 'true' THEN 'in_queue'
            WHEN is_content_rule_applied = 'true' THEN 'Filtered' ELSE '' END AS status
FROM matched_videos m LEFT JOIN sites s ON s.id = m.site_id LEFT JOIN titles t ON t.id = m.title_id
