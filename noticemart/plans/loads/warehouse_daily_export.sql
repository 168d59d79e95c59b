-- The exported lines' ids and sanitised fields.
WITH exported AS (
    SELECT 'created' AS basis, created_at AS dated_at, * FROM matched_videos
    UNION ALL
    SELECT 'updated', updated_at, * FROM matched_videos
)
SELECT basis, id, coalesce(strftime(dated_at, '%Y-%m-%d'), 'undated') AS export_day,
       coalesce(replace(regexp_replace(COLUMNS(['clip_title', 'notes']), '[\r\n\t]', ' ', 'g'), '''', '"'), 'NULL'),
       coalesce(view_count::TEXT, 'NULL') AS view_count,
       coalesce(strftime(takeoff_time, '%Y-%m-%d %H:%M:%S'), '0000-00-00 00:00:00') AS takeoff_time
FROM exported
