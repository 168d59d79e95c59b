-- The matches that a first synchronisation leaves in the mirror, with the fields that the dashboard needs.
-- uses: match_mirror_sync, newest_extracted_states
SELECT a.*, if(action = 'kept', s.file_id, m.file_id) AS file_id,
       if(action = 'kept', s.clip_duration, m.clip_duration) AS clip_duration
FROM match_mirror_sync a LEFT JOIN newest_extracted_states s ON s.id = a.id LEFT JOIN matched_videos m ON m.id = a.id
WHERE action <> 'deleted'
