-- One row per line of each landed file, with its tab-separated fields.
SELECT *, string_split(line, chr(9)) AS fields
FROM (
    SELECT file_path, file_kind, file_day, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS lines FROM inbox_files)
)
