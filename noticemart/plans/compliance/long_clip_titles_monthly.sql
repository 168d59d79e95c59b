-- Long clips per active title and month.
-- uses: streamed_clips, named_titles
SELECT c.company_id, ym, coalesce(lower(c.content_type), 'unknown') AS content_type,
       coalesce(lower(priority_type), 'unknown') AS tier, title, count(*) AS reported
FROM streamed_clips c JOIN named_titles t ON t.id = c.title_id
WHERE clip_duration > 600
  AND (is_valid = 'delete' OR tracking_setting_id = 0 OR stop_at + INTERVAL 1 DAY <= closed_at OR start_at > closed_at)
      IS NOT TRUE
GROUP BY ALL
