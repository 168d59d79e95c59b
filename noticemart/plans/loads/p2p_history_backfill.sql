-- The manifest of the copied id ranges.
SELECT floor(id / 1000000)::BIGINT * 1000000 AS range_start, count(*) AS source_rows, count(DISTINCT id) AS stored_rows,
       count(DISTINCT id) FILTER (first_notice_send_time IS NOT NULL) AS noticed_rows,
       min(created_at - INTERVAL 8 HOUR)::DATE AS first_day, max(created_at - INTERVAL 8 HOUR)::DATE AS last_day
FROM p2p_sightings GROUP BY ALL
