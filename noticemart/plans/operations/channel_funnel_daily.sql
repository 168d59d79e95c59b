-- The daily funnel per tenant and channel.
-- uses: named_sites
WITH units AS (
    SELECT m.company_id, channel, m.id AS match_id, hide_flag, count_send_notice, created_at, takeoff_time,
           m.id::TEXT AS counted_as, if(channel = 'p2p', lower(key_id), NULL) AS torrent
    FROM matched_videos m JOIN named_sites s ON s.id = m.site_id WHERE channel IN ('ugc', 'hybrid', 'p2p')
    UNION ALL
    SELECT m.company_id, 'cyberlocker', m.id, hide_flag, count_send_notice, created_at, f.takeoff_time, f.id::TEXT, NULL
    FROM matched_videos m JOIN file_items f USING (file_id)
    UNION ALL
    SELECT m.company_id, 'linkingsite', m.id, hide_flag, l.count_send_notice, l.created_at, l.takeoff_time, m.id::TEXT,
           NULL
    FROM link_urls l JOIN matched_videos m ON m.id = l.match_id AND m.company_id = l.company_id
    UNION ALL
    SELECT m.company_id, 'searchengine', m.id, hide_flag, m.count_send_notice, h.created_at, h.takeoff_time,
           hit_store || h.id, NULL
    FROM search_hits h JOIN matched_videos m ON m.id = h.match_id AND m.company_id = h.company_id
), found AS (
    SELECT company_id, created_at::DATE AS report_day, channel, count(*) AS discovered,
           count(DISTINCT counted_as) FILTER (hide_flag = 2) AS matched,
           count(*) FILTER (hide_flag = 2 AND count_send_notice > 0) AS noticed,
           count(DISTINCT torrent) FILTER (hide_flag = 2) AS torrents
    FROM units WHERE created_at IS NOT NULL GROUP BY ALL
), removals AS (
    SELECT company_id, takeoff_time::DATE AS report_day, channel, count(DISTINCT match_id) AS removed
    FROM units WHERE takeoff_time IS NOT NULL GROUP BY ALL
)
SELECT company_id, report_day, channel,
       coalesce(COLUMNS(['discovered', 'matched', 'noticed', 'torrents', 'removed']), 0)
FROM found FULL JOIN removals USING (company_id, report_day, channel)
