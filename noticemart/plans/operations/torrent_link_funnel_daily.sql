-- New links to infringing torrents per day, and how many of them were noticed and removed.
SELECT l.company_id, l.created_at::DATE AS report_day, count(*) AS links, count(DISTINCT l.match_id) AS matched,
       count(*) FILTER (l.count_send_notice > 0) AS noticed,
       count(l.takeoff_time) FILTER (l.count_send_notice > 0) AS removed
FROM link_urls l
JOIN matched_videos m ON m.id = l.match_id AND m.company_id = l.company_id AND m.hide_flag = 2
JOIN sites s ON s.id = m.site_id AND lower(s.website_type) = 'p2p'
WHERE l.created_at IS NOT NULL
GROUP BY ALL
