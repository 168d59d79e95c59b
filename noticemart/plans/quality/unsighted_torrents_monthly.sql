-- Matched torrents without a sighting, by NOT EXISTS and by the null-aware NOT IN.
WITH torrents AS (
    SELECT DISTINCT company_id, title_id, strftime(created_at, '%Y-%m') AS ym, lower(key_id) AS torrent
    FROM matched_videos m JOIN sites s ON s.id = m.site_id AND lower(website_type) = 'p2p'
    WHERE title_id IS NOT NULL AND key_id IS NOT NULL AND created_at IS NOT NULL
), sighted AS (
    SELECT DISTINCT company_id, title_id, strftime(created_at, '%Y-%m') AS ym, lower(protocol_hash) AS torrent
    FROM p2p_sightings
), checked AS (
    SELECT *, torrent IN (SELECT s.torrent FROM sighted s
                          WHERE s.company_id = t.company_id AND s.title_id = t.title_id AND s.ym = t.ym) AS is_sighted
    FROM torrents t
)
SELECT company_id, title_id, ym, count(*) AS torrents, count(*) FILTER (is_sighted IS NOT TRUE) AS unsighted,
       count(*) FILTER (NOT is_sighted) AS surely_unsighted
FROM checked GROUP BY ALL
