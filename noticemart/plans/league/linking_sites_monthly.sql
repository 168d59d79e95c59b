-- Weighted links to enforced matches per linking site and month.
-- uses: enforced_matches
WITH links AS (
    SELECT match_id, site_id, if(item_count >= 1, item_count, 1) AS weight
    FROM link_urls WHERE site_id IN (SELECT id FROM sites)
)
SELECT m.company_id, m.ym, l.site_id, sum(weight)::BIGINT AS infringing,
       sum(if(takeoff_time IS NULL, 0, weight))::BIGINT AS takedowns,
       coalesce(sum(weight * removal_minutes), 0)::BIGINT AS takedown_minutes
FROM links l JOIN enforced_matches m ON m.id = l.match_id
GROUP BY ALL
