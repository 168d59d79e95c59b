-- The four peer-to-peer panels, for single months (months = 1) and trailing years (months = 12).
-- uses: year_windows
WITH peers AS (
    SELECT company_id, strftime(first_notice_send_time - INTERVAL 8 HOUR, '%Y-%m') AS ym,
           rtrim(lower(coalesce(isp_name, 'unknown')), ' ') AS isp,
           rtrim(lower(coalesce(country_name, 'unknown')), ' ') AS country,
           coalesce(country_code = 233, false) AS is_home,
           CASE WHEN isp LIKE '%korvane%' THEN 'korvane' WHEN isp LIKE '%quillex%'
               OR isp LIKE '%brumera%' THEN 'quillex'
                WHEN isp LIKE '%halvix%' THEN 'halvix' WHEN isp LIKE '%dovrin%' THEN 'dovrin'
                WHEN isp LIKE '%pelnor%' OR isp LIKE '%m&q%' THEN 'pelnor' END AS brand
    FROM p2p_sightings WHERE first_notice_send_time IS NOT NULL
), periods AS (
    SELECT *, 1 AS months FROM peers
    UNION ALL SELECT peers.* REPLACE (year_end AS ym), 12 FROM peers JOIN year_windows USING (ym)
), entries AS (
    SELECT months, company_id, ym, 'country' AS panel, country AS label, '-' AS country FROM periods
    UNION ALL SELECT months, company_id, ym, if(is_home, 'home', 'abroad'), isp, country FROM periods
    WHERE brand IS NULL
    UNION ALL SELECT months, company_id, ym, 'brand', brand, '-' FROM periods WHERE brand IS NOT NULL AND is_home
), ranked AS (
    SELECT months, company_id, ym, panel,
           row_number() OVER (PARTITION BY months, company_id, ym, panel ORDER BY count(*) DESC, label, country)::INT
               AS place,
           label, country, count(*) AS ips
    FROM entries GROUP BY months, company_id, ym, panel, label, country
), league AS (
    SELECT * FROM ranked WHERE place <= 10
    UNION ALL
    SELECT months, company_id, ym, panel, 11, 'Other', '-', sum(if(place > 10, ips, 0))::BIGINT
    FROM ranked WHERE panel <> 'brand' GROUP BY months, company_id, ym, panel
    UNION ALL
    SELECT months, company_id, ym, panel, 12, 'Total', '-', sum(ips)::BIGINT FROM ranked
    GROUP BY months, company_id, ym, panel
)
SELECT *, (ips * 0.8)::DOUBLE AS downloads FROM league
