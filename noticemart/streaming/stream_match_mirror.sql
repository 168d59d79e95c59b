-- The newest extracted state of every match.
-- uses: newest_extracted_states
SELECT id, company_id, hide_flag, view_count, count_send_notice, first_send_notice_date, takeoff_time, updated_at,
       file_path, versions
FROM newest_extracted_states
