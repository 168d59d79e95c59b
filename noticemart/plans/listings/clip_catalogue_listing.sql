-- The distinct addresses of matches and their files.
WITH stated AS (
    SELECT *, CASE WHEN hide_flag = 2 THEN 'infringing' WHEN hide_flag IN (23, 63) THEN 'monitored' ELSE 'other' END
        AS match_state
    FROM matched_videos
), entries AS (
    SELECT site_id, clip_url, title_id, match_state FROM stated
    UNION
    SELECT m.site_id, f.clip_url, title_id, match_state FROM stated m JOIN file_items f USING (file_id)
)
SELECT e.*, website_name, website_domain, website_type
FROM entries e JOIN sites s ON s.id = e.site_id WHERE clip_url <> '' AND title_id IS NOT NULL
