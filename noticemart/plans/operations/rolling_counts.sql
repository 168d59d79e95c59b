-- Units, removals and seconds to removal in the seven days ending with each day.
-- uses: closed_days, named_sites
WITH units AS (
    SELECT channel, first_send_notice_date::DATE AS start_day, first_send_notice_date, takeoff_time
    FROM matched_videos m JOIN named_sites s ON s.id = m.site_id WHERE channel IN ('ugc', 'hybrid')
    UNION ALL
    SELECT 'cyberlocker', created_at::DATE, first_send_notice_date, f.takeoff_time FROM matched_videos
    JOIN file_items f USING (file_id)
), windows AS (
    SELECT report_day, channel, coalesce(takeoff_time::DATE BETWEEN report_day - 6 AND report_day, false) AS is_removed,
           if(is_removed, date_sub('second', first_send_notice_date, takeoff_time), 0) AS taken
    FROM closed_days JOIN units ON start_day BETWEEN report_day - 6 AND report_day
), expected AS (
    SELECT report_day, unnest(['ugc', 'hybrid', 'cyberlocker']) AS channel FROM closed_days
)
SELECT report_day, channel, count(is_removed) AS units, count(*) FILTER (is_removed) AS removed,
       count(taken) AS averaged, sum(taken) AS total_seconds
FROM expected LEFT JOIN windows USING (report_day, channel) GROUP BY ALL
