-- The data lines of the match extracts, typed where they fit.
-- uses: inbox_lines
WITH checked AS (
    SELECT file_path, line_no, fields,
           len(fields) = 14 AND fields[1] <> 'NULL' AND fields[2] <> 'NULL'
           AND list_bool_and([x = 'NULL' OR regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
                              FOR x IN list_select(fields, [1, 2, 3, 4, 5, 6, 9, 10, 11])])
           AND list_bool_and([x IN ('NULL', '0000-00-00 00:00:00')
                              OR coalesce(strftime(try_strptime(x, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = x,
                                  false)
                              FOR x IN list_select(fields, [7, 8, 13, 14])]) AS accepted
    FROM inbox_lines WHERE file_kind = 'match_extract' AND line_no > 1 AND line <> ''
), typed AS (
    SELECT *, if(accepted, fields, NULL) AS texts, [TRY_CAST(x AS BIGINT) FOR x IN texts] AS numbers,
           [try_strptime(x, '%Y-%m-%d %H:%M:%S') FOR x IN texts] AS times
    FROM checked
)
SELECT file_path, line_no, accepted, numbers[1] AS id, numbers[2] AS company_id, numbers[3] AS title_id,
       numbers[4] AS site_id,
       numbers[5] AS view_count, numbers[6] AS count_send_notice, times[7] AS first_send_notice_date,
       times[8] AS takeoff_time,
       numbers[9] AS hide_flag, numbers[10] AS clip_duration, numbers[11] AS file_id,
       nullif(texts[12], 'NULL') AS clip_title,
       times[13] AS created_at, times[14] AS updated_at
FROM typed
