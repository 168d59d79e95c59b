-- The listing of matches on video and hybrid sites.
-- uses: linked_matches
SELECT id AS match_id, link_url, company_id, created_at::DATE AS report_day, channel, site_id, title_id,
       if(clip_url <> '', clip_url, download_url) AS hosting_url, status,
       if(matched_video_duration > 0, if(matched_audio_duration > 0, 'Audio/Video', 'Video'),
          if(matched_audio_duration > 0, 'Audio', 'N/A')) AS match_type,
       100 * matched_video_duration / nullif(clip_duration, 0) AS video_percent,
       100 * matched_audio_duration / nullif(clip_duration, 0) AS audio_percent,
       if(clip_duration >= 0,
          printf('%02d:%02d:%02d', clip_duration // 3600, clip_duration % 3600 // 60, clip_duration % 60),
          NULL) AS clip_time
FROM linked_matches WHERE channel = 'ugc' OR channel = 'hybrid' AND is_poster_whitelist_filtered = 'false'
