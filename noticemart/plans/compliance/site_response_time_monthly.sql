-- Clips and mean whole hours to removal per video site and month.
-- uses: video_site_clips
SELECT company_id, ym, site, count(*) FILTER (is_reported) AS reported, count(*) FILTER (is_removed) AS removed,
       avg(date_sub('hour', first_send_notice_date, takeoff_time)) AS response_hours
FROM video_site_clips GROUP BY ALL
