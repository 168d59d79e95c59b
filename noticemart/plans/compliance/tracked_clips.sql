-- Noticed clips of tracked titles, with the views they gained in their notice month.
-- uses: streamed_clips, named_titles
SELECT c.*, t.title, t.own_title, t.priority_type, coalesce(clip_duration >= 600, false) AS long_clip,
       takeoff_time < closed_at AS is_removed,
       (SELECT greatest(coalesce(max(h.view_count) FILTER (strftime(h.created_at, '%Y-%m') = c.ym), 0)
                        - coalesce(max(h.view_count) FILTER (strftime(h.created_at, '%Y-%m') < c.ym), 0), 0)
        FROM view_history h WHERE h.match_id = c.id AND h.company_id = c.company_id) AS gained
FROM streamed_clips c JOIN named_titles t ON t.id = c.title_id
WHERE count_send_notice > 0
  AND (tracking_setting_id > 0 OR tracking_setting_id = 0 AND stop_at >= TIMESTAMP '2016-01-01 07:00:00')
