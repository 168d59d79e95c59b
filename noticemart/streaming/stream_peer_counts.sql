-- Distinct sightings per day and country.
SELECT company_id, (created_at - INTERVAL 8 HOUR)::DATE AS report_day,
       rtrim(lower(coalesce(country_name, 'unknown')), ' ') AS country,
       count(DISTINCT id) AS sightings, count(DISTINCT id) FILTER (first_notice_send_time IS NOT NULL) AS noticed
FROM p2p_sightings WHERE created_at IS NOT NULL GROUP BY ALL
