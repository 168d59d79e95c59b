-- Removals by month end per site, by the days they took.
-- uses: tracked_clips
SELECT company_id, ym, site_id, channel, count(taken) AS removed, count(*) FILTER (taken < 1) AS under_1d,
       count(*) FILTER (taken IN (1, 2)) AS from_1d_to_3d, count(*) FILTER (taken IN (3, 4)) AS from_3d_to_5d,
       count(*) FILTER (taken IN (5, 6)) AS from_5d_to_7d, count(*) FILTER (taken >= 7) AS over_7d
FROM (SELECT *, if(is_removed, date_sub('day', first_send_notice_date, takeoff_time), NULL) AS taken FROM tracked_clips)
GROUP BY ALL
