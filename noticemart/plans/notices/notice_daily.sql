-- The daily enforcement log of the listed sites.
-- uses: sent_items, daily_mails, closed_days
WITH expected AS (
    SELECT company_id, s.id AS site_id, report_day
    FROM (SELECT DISTINCT company_id FROM titles), sites s, closed_days WHERE listed_from IS NOT NULL
), noticed AS (
    SELECT company_id, site_id, (first_send_notice_date - INTERVAL 8 HOUR)::DATE AS report_day,
           count(*) AS first_noticed
    FROM matched_videos WHERE hide_flag = 2 GROUP BY ALL
), outcomes AS (
    SELECT company_id, site_id, report_day, count(takeoff_time) AS removed,
           count(*) - count(takeoff_time) AS not_removed
    FROM (SELECT DISTINCT company_id, site_id, report_day, match_id, send_at, takeoff_time FROM sent_items) GROUP BY ALL
)
SELECT company_id, site_id, report_day,
       coalesce(COLUMNS(['first_noticed', 'removed', 'not_removed', 'first_mails', 'second_mails', 'third_mails']), 0),
       coalesce(m.first_mails + m.second_mails + m.third_mails, 0) AS total_mails
FROM expected
LEFT JOIN noticed USING (company_id, site_id, report_day)
LEFT JOIN outcomes USING (company_id, site_id, report_day)
LEFT JOIN daily_mails m USING (company_id, site_id, report_day)
