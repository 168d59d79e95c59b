-- Noticed search hits with the address they show and the folded name of their match's title.
SELECT h.company_id, h.site_id, h.takeoff_time, (h.first_send_notice_date - INTERVAL 8 HOUR)::DATE AS notice_day,
       CASE WHEN h.link_id <> 0 THEN l.link_url WHEN h.item_id <> 0 THEN f.clip_url ELSE m.clip_url END AS address,
       rtrim(lower(t.meta_title), ' ') AS title
FROM search_hits h
JOIN sites s ON s.id = h.site_id
JOIN matched_videos m ON m.id = h.match_id AND m.company_id = h.company_id
LEFT JOIN link_urls l ON l.id = h.link_id AND l.match_id = h.match_id AND l.company_id = h.company_id
LEFT JOIN file_items f ON f.id = h.item_id
LEFT JOIN titles t ON t.id = m.title_id
WHERE h.first_send_notice_date IS NOT NULL
  AND (h.link_id <> 0 AND l.id IS NOT NULL OR h.link_id = 0 AND (h.item_id = 0 OR f.id IS NOT NULL))
