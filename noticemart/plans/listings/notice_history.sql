-- The listed series' matches on the main video site with the local times of their notices.
-- uses: described_matches
SELECT id AS match_id, company_id, meta_title AS title, clip_url, view_count, status,
       sign(matched_video_duration) * sign(clip_duration)
           * ((200 * abs(matched_video_duration) + abs(clip_duration)) // nullif(2 * abs(clip_duration), 0))
               AS video_percent,
       created_at - INTERVAL 5 HOUR AS found_at, last_send_notice_date - INTERVAL 5 HOUR AS last_notice_at,
       takeoff_time - INTERVAL 5 HOUR AS removed_at,
       (SELECT string_agg(strftime(i.created_at - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S'), ',' ORDER BY i.created_at)
        FROM notice_items i
        WHERE i.match_id = m.id AND i.company_id = m.company_id
          AND lower(notice_status) IN ('sent', 'saved', 'removed', 'submitted')) AS notice_times
FROM described_matches m
WHERE site_id = 1 AND is_poster_whitelist_filtered = 'false' AND list_contains(tracking_lists, 'series')
  AND found_at BETWEEN TIMESTAMP '2015-08-23 00:00:00' AND TIMESTAMP '2016-06-06 00:00:00'
