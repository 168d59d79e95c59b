-- Each clip once for every month-end snapshot of its year that includes it.
-- uses: streamed_clips, closed_months, named_titles
WITH snapshots AS (
    SELECT ym, date_trunc('year', first_day) + INTERVAL 7 HOUR AS opens_at,
           first_day + INTERVAL 1 MONTH + INTERVAL 7 HOUR AS ends_at
    FROM closed_months
)
SELECT c.company_id, s.ym, c.ym AS data_ym, c.site_id, c.channel, c.clip_duration, t.title,
       c.takeoff_time < ends_at AS is_removed,
       (is_valid = 'delete' OR tracking_setting_id = 0 OR stop_at + INTERVAL 1 DAY <= ends_at OR start_at > ends_at)
           IS NOT TRUE AS is_active
FROM streamed_clips c
JOIN snapshots s ON c.first_send_notice_date >= opens_at AND c.first_send_notice_date < ends_at
JOIN named_titles t ON t.id = c.title_id
