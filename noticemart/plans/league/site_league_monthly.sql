-- The ten worst sites of each channel and month, with Other, Total and month-end traffic ranks.
-- uses: site_detail, rank_entries
WITH top_ten AS (
    SELECT company_id, ym, channel, site_id,
           row_number() OVER (PARTITION BY company_id, ym, channel ORDER BY infringing DESC, site, site_id) AS place
    FROM site_detail WHERE site NOT IN ('unknown', 'other', 'total') QUALIFY place <= 10
), placed AS (
    SELECT * FROM site_detail LEFT JOIN top_ten USING (company_id, ym, channel, site_id)
), shown AS (
    SELECT *, 1 AS weight FROM placed WHERE place IS NOT NULL
    UNION ALL SELECT * REPLACE (11 AS place, 'Other' AS site, NULL AS site_id), (placed.place IS NULL)::INT FROM placed
    UNION ALL SELECT * REPLACE (12 AS place, 'Total' AS site, NULL AS site_id), 1 FROM placed
), league AS (
    SELECT company_id, ym, channel, place::INT AS place, site, site_id,
           sum(weight * COLUMNS(['infringing', 'views']))::BIGINT, sum(weight * estimated)::DECIMAL(28, 8) AS estimated,
           sum(weight * duration) AS duration, sum(weight * COLUMNS(['takedowns', 'takedown_minutes']))::BIGINT
    FROM shown GROUP BY company_id, ym, channel, place, site, site_id
), last_snapshots AS (
    SELECT *, strftime(create_date, '%Y-%m') AS ym FROM rank_entries
    WHERE create_date IN (SELECT max(create_date) FROM rank_entries GROUP BY strftime(create_date, '%Y-%m'))
    QUALIFY row_number() OVER (PARTITION BY site_id, create_date ORDER BY position DESC) = 1
)
SELECT l.*, coalesce(nullif(s.country_name, ''), '-') AS host_country,
       if(r.site_rank > 0, r.site_rank, NULL) AS site_rank,
       coalesce(nullif(r.top_country, ''), '-') AS top_country
FROM league l
LEFT JOIN sites s ON s.id = l.site_id
LEFT JOIN last_snapshots r ON r.site_id = l.site_id AND r.ym = l.ym
