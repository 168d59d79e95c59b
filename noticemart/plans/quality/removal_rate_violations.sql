-- Dashboard cells with more removals than infringements.
-- uses: hosted_units, named_titles
SELECT u.company_id, (u.created_at - INTERVAL 8 HOUR)::DATE AS report_day, site_id, title,
       count(*) FILTER (hide_flag = 2) AS infringing,
       count(*) FILTER (count_send_notice > 0 AND first_send_notice_date < takeoff_time) AS removed,
       removed / infringing AS removal_rate
FROM hosted_units u JOIN named_titles t ON t.id = u.title_id AND t.company_id = u.company_id
WHERE u.created_at IS NOT NULL
GROUP BY u.company_id, report_day, site_id, title HAVING infringing > 0 AND removed > infringing
