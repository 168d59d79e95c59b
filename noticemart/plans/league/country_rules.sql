-- The last hand-made host country for each site name.
-- uses: inbox_lines
SELECT rtrim(lower(fields[1]), ' ') AS name, fields[2] AS country
FROM inbox_lines WHERE file_kind = 'corrections' AND len(fields) = 2 AND fields[1] <> '' AND fields[2] <> ''
QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_path DESC, line_no DESC) = 1
