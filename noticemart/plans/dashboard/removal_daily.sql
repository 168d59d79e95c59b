-- Units removed after a notice, and their minutes, per found day and removal day.
-- uses: hosted_units, named_titles
SELECT u.company_id, (u.created_at - INTERVAL 8 HOUR)::DATE AS report_day,
       (u.takeoff_time - INTERVAL 8 HOUR)::DATE AS takeoff_day, u.site_id, t.title, u.channel,
       count(*) AS removed, sum(date_sub('minute', first_send_notice_date, takeoff_time))::BIGINT AS removal_minutes
FROM hosted_units u JOIN named_titles t ON t.id = u.title_id AND t.company_id = u.company_id
WHERE hide_flag = 2 AND count_send_notice > 0 AND first_send_notice_date < takeoff_time
  AND u.created_at IS NOT NULL AND takeoff_day < DATE '2016-06-06'
GROUP BY ALL
