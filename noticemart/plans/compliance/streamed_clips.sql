-- Infringing clips on streaming sites, with the month of their first notice and the moment that month closed.
-- uses: named_sites
SELECT m.*, s.channel, s.site_alias, s.country_name, strftime(first_send_notice_date - INTERVAL 7 HOUR, '%Y-%m') AS ym,
       date_trunc('month', first_send_notice_date - INTERVAL 7 HOUR) + INTERVAL 1 MONTH + INTERVAL 7 HOUR AS closed_at
FROM matched_videos m JOIN named_sites s ON s.id = m.site_id
WHERE hide_flag = 2 AND s.channel IN ('ugc', 'hybrid') AND first_send_notice_date IS NOT NULL
