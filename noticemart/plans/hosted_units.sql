-- One row per counted unit on a hosting site: a whole clip, or one file of a match's file set.
WITH hosted AS (
    SELECT m.*, lower(s.website_type) AS channel,
           lower(s.website_type) = 'ugc' OR coalesce(lower(s.website_type) = 'hybrid' AND m.file_id = 0, false) AS whole
    FROM matched_videos m JOIN sites s ON s.id = m.site_id
    WHERE lower(s.website_type) IN ('ugc', 'hybrid', 'cyberlocker')
)
SELECT *, NULL::BIGINT AS file_size FROM hosted WHERE whole
UNION ALL
SELECT h.*, f.file_size FROM hosted h JOIN file_items f USING (file_id) WHERE NOT h.whole
