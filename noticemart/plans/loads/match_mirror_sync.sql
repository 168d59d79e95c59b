-- What a first synchronisation does to each match of the mirror.
-- uses: newest_extracted_states
WITH marks AS (
    SELECT company_id, max(created_at) AS created_mark, max(updated_at) AS updated_mark FROM newest_extracted_states
    GROUP BY ALL
), changed AS (
    SELECT m.* FROM matched_videos m LEFT JOIN marks USING (company_id)
    WHERE NOT is_archived AND created_at >= TIMESTAMP '2015-03-01 00:00:00'
      AND (created_at > coalesce(created_mark, '-infinity') OR updated_at > coalesce(updated_mark, '-infinity'))
), actions AS (
    SELECT *, if(id IN (SELECT id FROM newest_extracted_states), 'updated', 'inserted') AS action FROM changed
    UNION ALL BY NAME
    SELECT *, if(EXISTS (SELECT 1 FROM matched_videos m WHERE m.id = s.id
        AND m.company_id = s.company_id), 'kept', 'deleted') AS action
    FROM newest_extracted_states s WHERE id NOT IN (SELECT id FROM changed)
)
SELECT id, action, company_id, title_id, site_id, hide_flag, view_count, count_send_notice, first_send_notice_date,
       takeoff_time, created_at, updated_at
FROM actions
