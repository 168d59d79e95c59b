-- The torrents with at least one percent of a month's sightings.
SELECT strftime(created_at - INTERVAL 8 HOUR, '%Y-%m') AS ym, lower(p.protocol_hash) AS protocol_hash,
       count(*) AS sightings,
       (sum(count(*)) OVER (PARTITION BY ym))::BIGINT AS month_sightings
FROM p2p_sightings p WHERE p.protocol_hash IS NOT NULL AND created_at IS NOT NULL
GROUP BY ym, lower(p.protocol_hash) QUALIFY 100 * sightings >= month_sightings
