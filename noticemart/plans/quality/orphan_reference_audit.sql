-- Rows that point nowhere, or at something that is gone.
WITH pointers AS (
    SELECT 'matched_videos.site_id' AS reference_name, company_id, site_id AS target,
           site_id IN (SELECT id FROM sites) AS found
    FROM matched_videos
    UNION ALL SELECT 'matched_videos.title_id', company_id, title_id, title_id IN (SELECT id FROM titles)
    FROM matched_videos
    UNION ALL SELECT 'p2p_sightings.title_id', company_id, title_id, title_id IN (SELECT id FROM titles)
    FROM p2p_sightings
    UNION ALL
    SELECT 'matched_videos.file_id', company_id, nullif(file_id, 0), file_id IN (SELECT file_id FROM file_items)
    FROM matched_videos
    UNION ALL
    SELECT child || '.match_id', company_id, match_id, match_id IN (SELECT id FROM matched_videos)
    FROM (
        SELECT 'link_urls' AS child, company_id, match_id FROM link_urls
        UNION ALL SELECT 'search_hits', company_id, match_id FROM search_hits
        UNION ALL SELECT 'notice_items', company_id, match_id FROM notice_items
        UNION ALL SELECT 'view_history', company_id, match_id FROM view_history
        UNION ALL SELECT 'daily_views', company_id, match_id FROM daily_views
    )
)
SELECT reference_name, company_id, count(*) AS row_count, count(*) - count(target) AS unset,
       count(target) FILTER (found IS NOT TRUE) AS orphans,
       count(DISTINCT target) FILTER (found IS NOT TRUE) AS orphan_values
FROM pointers GROUP BY ALL
