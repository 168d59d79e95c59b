-- Clips with a first notice on video sites, of any classification.
-- uses: named_sites
SELECT m.*, s.site, strftime(first_send_notice_date - INTERVAL 8 HOUR, '%Y-%m') AS ym,
       count_send_notice > 0 AS is_reported,
       count_send_notice > 0 AND file_id = 0 AND takeoff_time IS NOT NULL AS is_removed
FROM matched_videos m JOIN named_sites s ON s.id = m.site_id
WHERE channel = 'ugc' AND first_send_notice_date IS NOT NULL
