-- Machines and cores per product and day.
-- uses: inbox_lines
WITH machines AS (
    SELECT file_day, string_split(fields[4], '.')[2] AS size, fields[5] AS service
    FROM inbox_lines WHERE file_kind = 'inventory' AND len(fields) = 9
    QUALIFY row_number() OVER (PARTITION BY file_day, fields[3] ORDER BY file_path DESC, line_no DESC) = 1
), sizes(size, cores) AS (
    VALUES ('nano', 1), ('micro', 1), ('small', 1), ('medium', 1), ('large', 2), ('xlarge', 4), ('2xlarge', 8),
           ('4xlarge', 16), ('8xlarge', 32), ('10xlarge', 40)
)
SELECT file_day AS report_day,
       CASE WHEN service LIKE '%SCANX%' THEN 'scanx' WHEN service LIKE '%SCAN%' THEN 'scan'
            WHEN service LIKE '%recover%' THEN 'recover' ELSE 'other' END AS product,
       count(*) AS machines, coalesce(sum(sizes.cores), 0)::BIGINT AS cores, count(*) - count(sizes.cores) AS unsized
FROM machines LEFT JOIN sizes USING (size) GROUP BY ALL
