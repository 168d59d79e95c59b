-- Seen and noticed peers and their distinct torrents per day, title and provider.
-- uses: named_titles
WITH events AS (
    SELECT *, false AS noticed, created_at AS happened_at FROM p2p_sightings
    UNION ALL
    SELECT *, true, first_notice_send_time FROM p2p_sightings
)
SELECT e.company_id, (happened_at - INTERVAL 8 HOUR)::DATE AS report_day, t.title, rtrim(lower(isp_name), ' ') AS isp,
       rtrim(lower(country_name), ' ') AS country, coalesce(country_code = 233, false) AS is_home, noticed,
       regexp_matches(lower(isp_name), 'korvane|quillex|brumera|halvix|dovrin|pelnor|m&q') AS is_cas,
       max(lower(priority_type)) AS tier, count(peer_ip_address) AS ips, count(DISTINCT lower(protocol_hash)) AS hashes
FROM events e JOIN named_titles t ON t.id = e.title_id
WHERE happened_at IS NOT NULL AND isp_name IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
