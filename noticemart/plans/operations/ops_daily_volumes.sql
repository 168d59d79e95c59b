-- Daily matches and notices in every channel, over all tenants.
-- uses: closed_days, named_sites
WITH sited AS (
    SELECT m.*, channel, is_focus FROM matched_videos m JOIN named_sites s ON s.id = m.site_id
), links AS (
    SELECT l.* FROM link_urls l JOIN matched_videos m ON m.id = l.match_id AND m.company_id = l.company_id
), events AS (
    SELECT channel || ' found' AS kind, created_at AS happened_at FROM sited
    UNION ALL SELECT channel || ' noticed', first_send_notice_date FROM sited WHERE count_send_notice > 0
    UNION ALL SELECT 'focus', created_at FROM sited WHERE is_focus AND hide_flag = 2
    UNION ALL SELECT 'file', created_at FROM matched_videos JOIN file_items USING (file_id)
    UNION ALL SELECT 'link', created_at FROM links
    UNION ALL SELECT 'link notice', first_send_notice_date FROM links WHERE count_send_notice > 0
    UNION ALL SELECT 'hit', created_at FROM search_hits
    UNION ALL SELECT 'hit notice', first_send_notice_date FROM search_hits WHERE count_send_notice > 0
    UNION ALL SELECT 'peer', created_at FROM p2p_sightings
    UNION ALL SELECT 'peer notice', first_notice_send_time FROM p2p_sightings
)
SELECT report_day, count(*) FILTER (kind = 'ugc found') AS ugc_matches,
       count(*) FILTER (kind = 'hybrid found') AS hybrid_matches,
       count(*) FILTER (kind = 'file') AS file_matches, ugc_matches + hybrid_matches + file_matches AS hosting_matches,
       count(*) FILTER (kind = 'link') AS link_matches, count(*) FILTER (kind = 'hit') AS search_matches,
       count(*) FILTER (kind = 'peer') AS p2p_ips, count(*) FILTER (kind = 'focus') AS focus_infringing,
       count(*) FILTER (kind = 'ugc noticed') AS ugc_notices,
       count(*) FILTER (kind = 'hybrid noticed') AS hybrid_notices,
       count(*) FILTER (kind = 'cyberlocker noticed') AS file_notices,
       ugc_notices + hybrid_notices + file_notices AS hosting_notices,
       count(*) FILTER (kind = 'link notice') AS link_notices, count(*) FILTER (kind = 'hit notice') AS search_notices,
       count(*) FILTER (kind = 'peer notice') AS p2p_notices
FROM closed_days LEFT JOIN events ON happened_at::DATE = report_day
GROUP BY report_day
