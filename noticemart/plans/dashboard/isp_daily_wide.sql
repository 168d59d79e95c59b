-- Peers, torrents, matches and duration for all and for noticed peers.
WITH events AS (
    SELECT *, false AS noticed, created_at AS happened_at FROM p2p_sightings
    UNION ALL
    SELECT *, true, first_notice_send_time FROM p2p_sightings
), swarms AS (
    SELECT company_id, (happened_at - INTERVAL 8 HOUR)::DATE AS report_day, title_id, noticed,
           rtrim(lower(isp_name), ' ') AS isp, rtrim(lower(country_name), ' ') AS country,
           lower(protocol_hash) AS torrent, count(peer_ip_address) AS ips
    FROM events
    WHERE happened_at IS NOT NULL AND title_id IS NOT NULL AND protocol_hash IS NOT NULL
      AND isp_name IS NOT NULL AND country_name IS NOT NULL
    GROUP BY ALL
), torrents AS (
    SELECT company_id, title_id, lower(key_id) AS torrent, count(*) AS matches, sum(clip_duration) AS duration
    FROM matched_videos GROUP BY ALL
)
SELECT company_id, report_day, title_id, isp, country,
       coalesce(sum(ips) FILTER (NOT noticed), 0)::BIGINT AS all_ips, count(*) FILTER (NOT noticed) AS all_hashes,
       coalesce(sum(matches) FILTER (NOT noticed), 0)::BIGINT AS all_matches,
       coalesce(sum(duration) FILTER (NOT noticed), 0)::BIGINT AS all_duration,
       coalesce(sum(ips) FILTER (noticed), 0)::BIGINT AS noticed_ips, count(*) FILTER (noticed) AS noticed_hashes,
       coalesce(sum(matches) FILTER (noticed), 0)::BIGINT AS noticed_matches,
       coalesce(sum(duration) FILTER (noticed), 0)::BIGINT AS noticed_duration
FROM swarms LEFT JOIN torrents USING (company_id, title_id, torrent)
WHERE noticed OR matches > 0
GROUP BY ALL
