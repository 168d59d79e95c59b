-- Noticed infringing matches with their notice month and their minutes to removal.
SELECT *, strftime(first_send_notice_date - INTERVAL 8 HOUR, '%Y-%m') AS ym,
       date_sub('minute', first_send_notice_date, takeoff_time) AS removal_minutes
FROM matched_videos WHERE hide_flag = 2 AND count_send_notice > 0 AND first_send_notice_date IS NOT NULL
