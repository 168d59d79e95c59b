-- The ten worst sites of each channel over twelve months, with Other and Total.
-- uses: site_detail, year_windows
WITH years AS (
    SELECT company_id, year_end AS ym, channel, site, site_id,
           sum(COLUMNS(['infringing', 'views', 'estimated', 'takedowns', 'takedown_minutes']))
    FROM site_detail JOIN year_windows USING (ym) GROUP BY company_id, year_end, channel, site, site_id
), top_ten AS (
    SELECT company_id, ym, channel, site_id,
           row_number() OVER (PARTITION BY company_id, ym, channel ORDER BY infringing DESC, site, site_id) AS place
    FROM years WHERE site NOT IN ('unknown', 'other', 'total') QUALIFY place <= 10
), placed AS (
    SELECT * FROM years LEFT JOIN top_ten USING (company_id, ym, channel, site_id)
), shown AS (
    SELECT *, true AS counts FROM placed WHERE place IS NOT NULL
    UNION ALL SELECT * REPLACE (11 AS place, 'Other' AS site, NULL AS site_id), placed.place IS NULL FROM placed
    UNION ALL SELECT * REPLACE (12 AS place, 'Total' AS site, NULL AS site_id), true FROM placed
)
SELECT company_id, ym, channel, place::INT AS place, site, site_id,
       sum(if(counts, COLUMNS(['infringing', 'views']), 0))::BIGINT,
       sum(if(counts, estimated, 0))::DECIMAL(28, 8) AS estimated,
       sum(if(counts, COLUMNS(['takedowns', 'takedown_minutes']), 0))::BIGINT
FROM shown GROUP BY company_id, ym, channel, place, site, site_id
