-- One typed row per file of ticket statistics.
WITH split AS (
    SELECT file_path, file_day,
           [trim(split_part(line, ',', 1), ' ')
               FOR line IN string_split(replace(body, chr(13), ''), chr(10)) IF line <> ''] AS texts
    FROM inbox_files WHERE file_kind = 'ticket_stats'
), checked AS (
    SELECT *, CASE WHEN len(texts) = 0 THEN 'empty' WHEN len(texts) < 13 THEN 'short'
                   WHEN list_bool_and([regexp_full_match(x, '[0-9]{1,18}')
                       FOR x IN texts[2:4] || texts[6:9] || texts[11:13]])
                   THEN 'ok' ELSE 'invalid' END AS status,
           if(status = 'ok', texts[2:], NULL) AS v
    FROM split
)
SELECT file_path, file_day AS report_day, status, v[1]::BIGINT AS v01, v[2]::BIGINT AS v02, v[3]::BIGINT AS v03,
       v[4] AS v04,
       v[5]::BIGINT AS v05, v[6]::BIGINT AS v06, v[7]::BIGINT AS v07, v[8]::BIGINT AS v08, v[9] AS v09,
       v[10]::BIGINT AS v10, v[11]::BIGINT AS v11, v[12]::BIGINT AS v12
FROM checked
