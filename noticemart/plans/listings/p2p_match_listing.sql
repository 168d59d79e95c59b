-- The listing of matched torrents with the countries of their peers.
-- uses: linked_matches
SELECT id AS match_id, link_url, company_id, created_at::DATE AS report_day, meta_title AS title,
       clip_url AS source_url,
       view_count AS infringers, status,
       (SELECT string_agg(DISTINCT country_name, ';' ORDER BY country_name) FROM p2p_sightings p
        WHERE p.company_id = m.company_id AND lower(p.protocol_hash) = lower(m.key_id)) AS peer_countries
FROM linked_matches m WHERE channel = 'p2p' AND is_poster_whitelist_filtered = 'false'
