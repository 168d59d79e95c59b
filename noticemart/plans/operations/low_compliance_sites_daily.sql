-- The sites that removed at most 80 percent of the previous week's noticed infringements.
-- uses: closed_days
WITH cohorts AS (
    SELECT report_day, site_id, 5 * count(takeoff_time) <= 4 * count(*) AS is_low
    FROM closed_days JOIN matched_videos ON first_send_notice_date::DATE BETWEEN report_day - 7 AND report_day - 1
    WHERE hide_flag = 2 AND count_send_notice > 0 GROUP BY report_day, site_id
)
SELECT report_day, count(is_low) AS site_count, count(*) FILTER (is_low) AS low_sites,
       100 * low_sites / nullif(site_count, 0) AS low_percent
FROM closed_days LEFT JOIN cohorts USING (report_day) GROUP BY report_day
