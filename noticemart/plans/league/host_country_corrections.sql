-- Reported infringements per site and month, with the host country that the last hand-made rule gives.
-- uses: country_rules
SELECT company_id, strftime(first_send_notice_date - INTERVAL 8 HOUR, '%Y-%m') AS ym, site_id, count(*) AS reported,
       s.country_name AS source_country, coalesce(r.country, s.country_name, '-') AS host_country,
       r.name IS NOT NULL AS corrected
FROM matched_videos m JOIN sites s ON s.id = m.site_id
LEFT JOIN country_rules r ON r.name = rtrim(lower(s.website_name), ' ')
WHERE hide_flag = 2 AND first_send_notice_date IS NOT NULL
GROUP BY ALL
