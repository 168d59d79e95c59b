-- Notice items that went out, with their match's site and removal.
SELECT i.*, m.site_id, m.takeoff_time, (send_at - INTERVAL 8 HOUR)::DATE AS report_day
FROM notice_items i JOIN matched_videos m ON m.id = i.match_id AND m.company_id = i.company_id
WHERE send_at IS NOT NULL
