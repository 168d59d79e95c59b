-- Noticed peers and downloads per day, canonical title and provider.
-- uses: named_titles
SELECT p.company_id, (first_notice_send_time - INTERVAL 8 HOUR)::DATE AS report_day,
       coalesce(t.title, 'unknown') AS title,
       rtrim(lower(coalesce(isp_name, 'unknown')), ' ') AS isp,
       rtrim(lower(coalesce(country_name, 'unknown')), ' ') AS country, coalesce(country_code = 233, false) AS is_home,
       regexp_matches(lower(coalesce(isp_name, '')), 'korvane|quillex|brumera|halvix|dovrin|pelnor|m&q') AS is_cas,
       count(*) AS ips, (count(*) * 0.8)::DOUBLE AS downloads
FROM p2p_sightings p LEFT JOIN named_titles t ON t.id = p.title_id
WHERE first_notice_send_time IS NOT NULL
GROUP BY ALL
