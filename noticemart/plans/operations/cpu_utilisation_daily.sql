-- Mean processor load per host and per service and day.
-- uses: inbox_lines
WITH series AS (
    SELECT unnest(from_json(if(json_valid(body), body, '[]'),
        '[{"endpoint": "TEXT", "counter": "TEXT", "Values": [{"timestamp": "BIGINT", "value": "DOUBLE"}]}]')) AS s
    FROM inbox_files WHERE file_kind = 'cpu_payload'
), readings AS (
    SELECT endpoint, make_timestamp(reading."timestamp" * 1000000)::DATE AS report_day, reading."value" AS busy
    FROM (SELECT s.endpoint, unnest(s."Values") AS reading FROM series WHERE s.counter = 'cpu.busy')
    WHERE endpoint IS NOT NULL AND reading."timestamp" IS NOT NULL
), placements AS (
    SELECT DISTINCT file_day AS report_day, 'ip-' || replace(fields[6], '.', '-') AS endpoint,
           CASE WHEN fields[5] LIKE '%INDEX%' THEN 'INDEX'
                WHEN fields[5] LIKE '%Harvest%' AND fields[5] LIKE '%Crawler%' THEN 'Harvest' ELSE fields[5] END
                    AS service
    FROM inbox_lines WHERE file_kind = 'inventory' AND len(fields) = 9
)
SELECT 'host' AS level, report_day, endpoint AS name, count(*) AS samples, avg(coalesce(busy, 0)) AS mean_busy
FROM readings GROUP BY report_day, endpoint
UNION ALL
SELECT 'service', report_day, service, count(*), avg(busy)
FROM readings JOIN placements USING (report_day, endpoint) WHERE busy <= 100 GROUP BY report_day, service
